-- Distinct students per school and day, from the start of the as-of school year to the as-of date.
rng AS (
    SELECT make_date(year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END, 7, 1) AS lo, as_of AS hi FROM params
),
days AS (SELECT CAST(d AS DATE) AS Day FROM rng, generate_series(rng.lo, rng.hi, INTERVAL 1 DAY) t(d))
-- final
SELECT e.SchoolId, days.Day, count(DISTINCT e.StudentUSI) AS Students
FROM cur_enrollment e JOIN days
  ON e.EntryDate <= days.Day AND (e.ExitWithdrawDate IS NULL OR e.ExitWithdrawDate >= days.Day)
GROUP BY ALL
