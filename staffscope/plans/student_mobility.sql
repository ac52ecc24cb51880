-- Students at more than one school within a year.
SELECT StudentUSI, SchoolYearStart, count(DISTINCT SchoolId)::INTEGER AS Schools,
       list(DISTINCT SchoolId ORDER BY SchoolId) AS SchoolIds
FROM sey GROUP BY ALL HAVING count(DISTINCT SchoolId) > 1
