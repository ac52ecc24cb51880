-- Where each school's students are enrolled the following school year.
sy AS (
    SELECT DISTINCT s.StudentUSI, s.SchoolId, s.SchoolYearStart, o.LEAId
    FROM sey s LEFT JOIN org o ON o.EducationOrganizationId = s.SchoolId
),
ranked AS (
    SELECT a.SchoolId, a.SchoolYearStart,
           CASE WHEN EXISTS (SELECT 1 FROM sy b WHERE b.StudentUSI = a.StudentUSI
                               AND b.SchoolYearStart = a.SchoolYearStart + 1 AND b.SchoolId = a.SchoolId) THEN 0
                WHEN EXISTS (SELECT 1 FROM sy b WHERE b.StudentUSI = a.StudentUSI
                               AND b.SchoolYearStart = a.SchoolYearStart + 1 AND b.LEAId = a.LEAId) THEN 1
                WHEN EXISTS (SELECT 1 FROM sy b WHERE b.StudentUSI = a.StudentUSI
                               AND b.SchoolYearStart = a.SchoolYearStart + 1) THEN 2
                ELSE 3 END AS rnk
    FROM sy a, params
    WHERE a.SchoolYearStart < year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END
)
-- final
SELECT SchoolId, SchoolYearStart, count(*) AS Students,
       count(*) FILTER (WHERE rnk = 0) AS SameSchool, count(*) FILTER (WHERE rnk = 1) AS SameDistrict,
       count(*) FILTER (WHERE rnk = 2) AS OtherDistrict, count(*) FILTER (WHERE rnk = 3) AS NotEnrolled,
       count(*) FILTER (WHERE rnk = 0) / count(*) AS ReturnRate
FROM ranked
GROUP BY SchoolId, SchoolYearStart
