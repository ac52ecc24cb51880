-- Distinct students per school, year and entry grade.
SELECT e.SchoolId, e.SchoolYearStart, COALESCE(d.CodeValue, 'Unknown') AS EntryGrade, count(DISTINCT e.StudentUSI) AS Students
FROM sey e
JOIN cur_enrollment c ON c.StudentUSI = e.StudentUSI AND c.SchoolId = e.SchoolId AND c.EntryDate = e.EntryDate
LEFT JOIN descriptor d ON d.DescriptorId = c.EntryGradeLevelDescriptorId
GROUP BY ALL
