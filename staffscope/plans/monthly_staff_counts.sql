-- Distinct staff in force per organization and month of the as-of school year.
rng AS (
    SELECT make_date(year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END, 7, 1) AS lo,
           date_trunc('month', as_of)::DATE AS hi FROM params
),
months AS (SELECT CAST(m AS DATE) AS Month FROM rng, generate_series(rng.lo, rng.hi, INTERVAL 1 MONTH) t(m))
-- final
SELECT a.EducationOrganizationId, months.Month, count(DISTINCT a.StaffUSI) AS Staff
FROM cur_assignment a JOIN months
  ON a.BeginDate <= last_day(months.Month) AND (a.EndDate IS NULL OR a.EndDate >= months.Month)
WHERE a.EndDate IS NULL OR a.EndDate >= a.BeginDate
GROUP BY ALL
