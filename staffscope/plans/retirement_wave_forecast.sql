-- Current staff per district reaching retirement age in the next years.
cur AS (
    SELECT DISTINCT s.LEAId, s.StaffUSI, st.BirthDate
    FROM say_org s LEFT JOIN staff st ON st.StaffUSI = s.StaffUSI, params
    WHERE s.LEAId IS NOT NULL
      AND s.SchoolYearStart = year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END
)
-- final
SELECT c.LEAId, k.k AS YearsAhead, (y0 + k.k)::INTEGER AS SchoolYearStart, count(*) AS CurrentStaff,
       count(*) FILTER (WHERE c.BirthDate IS NOT NULL
             AND ((y0 + k.k + 1) * 10000 + 701 - (year(c.BirthDate) * 10000 + month(c.BirthDate) * 100 + day(c.BirthDate))) // 10000 >= 56) AS Eligible
FROM cur c
CROSS JOIN (SELECT range::INTEGER AS k FROM range(0, 6)) k
CROSS JOIN (SELECT year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END AS y0 FROM params) p
GROUP BY c.LEAId, k.k, y0
