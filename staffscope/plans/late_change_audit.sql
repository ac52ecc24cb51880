-- Changes recorded after the school year they concern had ended.
ev AS (
    SELECT 'staff_assignment' AS source_table, COALESCE(EndDate, BeginDate) AS d, CAST(LastModifiedDate AS DATE) AS m
    FROM (SELECT DISTINCT * FROM staff_assignment)
    UNION ALL
    SELECT 'enrollment', COALESCE(ExitWithdrawDate, EntryDate), CAST(LastModifiedDate AS DATE)
    FROM (SELECT DISTINCT * FROM enrollment)
),
ev_y AS (SELECT source_table, year(d) - CASE WHEN month(d) < 7 THEN 1 ELSE 0 END AS y, m FROM ev)
-- final
SELECT source_table, y AS SchoolYearStart, count(*) AS Rows,
       count(*) FILTER (WHERE m > make_date(y + 1, 6, 30)) AS LateRows,
       max(m - make_date(y + 1, 6, 30)) FILTER (WHERE m > make_date(y + 1, 6, 30))::INTEGER AS MaxDelayDays
FROM ev_y GROUP BY ALL
