-- One race label per student and organization.
SELECT r.StudentUSI, r.EducationOrganizationId, r.n::INTEGER AS RaceCount,
       CASE WHEN r.n > 1 THEN 'Multiple' ELSE COALESCE(d.ShortDescription, 'None') END AS RaceEthnic
FROM (SELECT StudentUSI, EducationOrganizationId, count(DISTINCT RaceDescriptorId) AS n,
             min(RaceDescriptorId) AS code
      FROM student_race GROUP BY StudentUSI, EducationOrganizationId) r
LEFT JOIN descriptor d ON d.DescriptorId = r.code
