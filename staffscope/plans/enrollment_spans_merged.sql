-- Overlapping or back-to-back enrollments per student and school merged into spans.
e AS (
    SELECT StudentUSI, SchoolId, EntryDate, COALESCE(ExitWithdrawDate, DATE '9999-12-31') AS x
    FROM cur_enrollment WHERE ExitWithdrawDate IS NULL OR ExitWithdrawDate >= EntryDate
),
flag AS (
    SELECT *, CASE WHEN max(x) OVER (PARTITION BY StudentUSI, SchoolId ORDER BY EntryDate, x
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 >= EntryDate
                   THEN 0 ELSE 1 END AS new_span
    FROM e
),
grp AS (
    SELECT *, sum(new_span) OVER (PARTITION BY StudentUSI, SchoolId ORDER BY EntryDate, x
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM flag
)
-- final
SELECT StudentUSI, SchoolId, min(EntryDate) AS SpanStart,
       CASE WHEN max(x) = DATE '9999-12-31' THEN NULL ELSE max(x) END AS SpanEnd, count(*)::INTEGER AS Enrollments
FROM grp GROUP BY StudentUSI, SchoolId, g
