-- Career summary per staff member.
SELECT StaffUSI, min(SchoolYearStart) AS FirstYear, max(SchoolYearStart) AS LastYear,
       list(DISTINCT SchoolYearStart ORDER BY SchoolYearStart) AS Years,
       list(DISTINCT EducationOrganizationId ORDER BY EducationOrganizationId) AS Organizations,
       count(DISTINCT (StaffUSI, EducationOrganizationId, StaffClassificationDescriptorId, BeginDate))::INTEGER AS Assignments
FROM say GROUP BY StaffUSI
