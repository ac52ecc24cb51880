-- Distinct staff per district, year and age band.
SELECT p.LEAId, p.SchoolYearStart,
       CASE WHEN st.BirthDate IS NULL THEN 'unknown'
            WHEN a.age < 30 THEN 'under 30' WHEN a.age < 40 THEN '30-39' WHEN a.age < 50 THEN '40-49'
            WHEN a.age < 56 THEN '50-55' ELSE '56 and over' END AS AgeBand,
       count(*) AS Staff
FROM (SELECT DISTINCT LEAId, SchoolYearStart, StaffUSI FROM say_org) p
LEFT JOIN staff st ON st.StaffUSI = p.StaffUSI
CROSS JOIN LATERAL (SELECT trunc(((p.SchoolYearStart + 1) * 10000 + 701
        - (year(st.BirthDate) * 10000 + month(st.BirthDate) * 100 + day(st.BirthDate))) / 10000) AS age) a
GROUP BY ALL
