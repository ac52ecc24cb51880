-- Distinct students per school on the as-of date.
SELECT e.SchoolId, o.NameOfInstitution AS Campus, count(DISTINCT e.StudentUSI) AS Students
FROM cur_enrollment e LEFT JOIN edorg o ON o.EducationOrganizationId = e.SchoolId, params
WHERE e.EntryDate <= params.as_of AND (e.ExitWithdrawDate IS NULL OR e.ExitWithdrawDate >= params.as_of)
GROUP BY ALL
