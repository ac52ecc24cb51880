-- Distinct staff per district, year and classification, with shares of the district-year.
SELECT s.LEAId, s.SchoolYearStart, d.CodeValue AS AssignmentType, count(DISTINCT s.StaffUSI) AS Staff,
       count(DISTINCT s.StaffUSI) / max(t.n) AS Share
FROM say_org s
LEFT JOIN descriptor d ON d.DescriptorId = s.StaffClassificationDescriptorId
JOIN (SELECT LEAId, SchoolYearStart, count(DISTINCT StaffUSI) AS n FROM say_org GROUP BY LEAId, SchoolYearStart) t
  ON t.LEAId IS NOT DISTINCT FROM s.LEAId AND t.SchoolYearStart = s.SchoolYearStart
GROUP BY s.LEAId, s.SchoolYearStart, d.CodeValue
