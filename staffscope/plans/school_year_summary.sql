-- System-wide staff, hires, exits, students and vacancies per school year.
yrs AS (SELECT SchoolYearStart FROM say UNION SELECT SchoolYearStart FROM sey
        UNION SELECT SchoolYearStart FROM pm WHERE SchoolYearStart IS NOT NULL)
-- final
SELECT y.SchoolYearStart,
       (SELECT count(DISTINCT StaffUSI) FROM say WHERE SchoolYearStart = y.SchoolYearStart) AS Staff,
       (SELECT count(DISTINCT StaffUSI) FROM say WHERE SchoolYearStart = y.SchoolYearStart AND NewHire) AS NewHires,
       (SELECT count(DISTINCT StaffUSI) FROM say WHERE SchoolYearStart = y.SchoolYearStart AND ExitsThisYear) AS Exits,
       (SELECT count(DISTINCT StudentUSI) FROM sey WHERE SchoolYearStart = y.SchoolYearStart) AS Students,
       (SELECT count(DISTINCT (EducationOrganizationId, RequisitionNumber)) FROM pm
         WHERE SchoolYearStart = y.SchoolYearStart) AS VacantPositions
FROM yrs y
