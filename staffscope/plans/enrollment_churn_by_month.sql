-- Entries and exits per school and calendar month.
en AS (SELECT SchoolId, date_trunc('month', EntryDate)::DATE AS Month, count(*) AS n FROM cur_enrollment GROUP BY ALL),
ex AS (SELECT SchoolId, date_trunc('month', ExitWithdrawDate)::DATE AS Month, count(*) AS n FROM cur_enrollment
       WHERE ExitWithdrawDate IS NOT NULL GROUP BY ALL)
-- final
SELECT COALESCE(en.SchoolId, ex.SchoolId) AS SchoolId, COALESCE(en.Month, ex.Month) AS Month,
       COALESCE(en.n, 0) AS Entries, COALESCE(ex.n, 0) AS Exits
FROM en FULL JOIN ex ON en.SchoolId = ex.SchoolId AND en.Month = ex.Month
