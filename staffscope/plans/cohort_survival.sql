-- Survival of each year's new-hire cohort.
py AS (SELECT DISTINCT StaffUSI, SchoolYearStart FROM say),
cohort AS (
    SELECT DISTINCT s.StaffUSI, s.SchoolYearStart AS CohortYear FROM say s
    WHERE s.NewHire AND NOT EXISTS (SELECT 1 FROM py WHERE py.StaffUSI = s.StaffUSI AND py.SchoolYearStart = s.SchoolYearStart - 1)
),
ks AS (SELECT range::INTEGER AS k FROM range(0, 6))
-- final
SELECT c.CohortYear, ks.k AS YearsLater, max(sz.n) AS CohortSize,
       count(py.StaffUSI) AS StillEmployed, count(py.StaffUSI) / max(sz.n) AS SurvivalRate
FROM cohort c CROSS JOIN ks
JOIN (SELECT CohortYear, count(*) AS n FROM cohort GROUP BY CohortYear) sz ON sz.CohortYear = c.CohortYear
LEFT JOIN py ON py.StaffUSI = c.StaffUSI AND py.SchoolYearStart = c.CohortYear + ks.k
, params
WHERE c.CohortYear + ks.k <= year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END
GROUP BY c.CohortYear, ks.k
