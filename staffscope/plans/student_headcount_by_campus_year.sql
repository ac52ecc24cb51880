-- Distinct students per school and year, and those still enrolled.
SELECT e.SchoolId, e.SchoolYearStart, o.NameOfInstitution AS Campus, count(DISTINCT e.StudentUSI) AS Students,
       count(DISTINCT CASE WHEN e.IsOpen THEN e.StudentUSI END) AS StillEnrolled
FROM sey e LEFT JOIN edorg o ON o.EducationOrganizationId = e.SchoolId
GROUP BY ALL
