-- Year-to-year staff flows between districts.
pdist AS (SELECT DISTINCT StaffUSI, SchoolYearStart, LEAId FROM say_org WHERE LEAId IS NOT NULL),
y0 AS (SELECT year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END AS y0 FROM params)
-- final
SELECT a.SchoolYearStart, a.LEAId AS FromLEAId, b.LEAId AS ToLEAId, false AS "Left", count(DISTINCT a.StaffUSI) AS Staff
FROM pdist a JOIN pdist b ON b.StaffUSI = a.StaffUSI AND b.SchoolYearStart = a.SchoolYearStart + 1, y0
WHERE a.SchoolYearStart < y0.y0
GROUP BY ALL
UNION ALL
SELECT a.SchoolYearStart, a.LEAId, NULL, true, count(DISTINCT a.StaffUSI)
FROM pdist a, y0
WHERE a.SchoolYearStart < y0.y0
  AND NOT EXISTS (SELECT 1 FROM pdist b WHERE b.StaffUSI = a.StaffUSI AND b.SchoolYearStart = a.SchoolYearStart + 1)
GROUP BY ALL
