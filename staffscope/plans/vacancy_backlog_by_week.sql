-- Postings open at the end of each Sunday-ending week, per district, from the
-- district's first open week to the last Sunday on or before the as-of date.
post AS (
    SELECT o.LEAId, o.District, p.DatePosted, p.DatePostingRemoved,
           p.DatePosted + CAST((7 - isodow(p.DatePosted)) % 7 AS INTEGER) AS FirstWeek
    FROM cur_position p
    LEFT JOIN org o ON o.EducationOrganizationId = p.EducationOrganizationId
    WHERE p.DatePosted IS NOT NULL
),
last_week AS (
    SELECT as_of - CAST(isodow(as_of) % 7 AS INTEGER) AS LastWeek FROM params
),
district_weeks AS (
    SELECT d.LEAId, d.District, CAST(w.WeekEnding AS DATE) AS WeekEnding
    FROM (
        SELECT LEAId, District, min(FirstWeek) AS FirstWeek
        FROM post, last_week
        WHERE (DatePostingRemoved IS NULL OR DatePostingRemoved > FirstWeek) AND FirstWeek <= LastWeek
        GROUP BY LEAId, District
    ) d, last_week,
    LATERAL (SELECT unnest(generate_series(CAST(d.FirstWeek AS TIMESTAMP), CAST(LastWeek AS TIMESTAMP),
                                           INTERVAL 7 DAY)) AS WeekEnding) w
)
-- final
SELECT w.LEAId, w.District,
       year(w.WeekEnding) - CASE WHEN month(w.WeekEnding) < 8 THEN 1 ELSE 0 END AS SchoolYearStart,
       w.WeekEnding,
       (SELECT count(*) FROM post p
        WHERE p.LEAId IS NOT DISTINCT FROM w.LEAId AND p.District IS NOT DISTINCT FROM w.District
          AND p.DatePosted <= w.WeekEnding
          AND (p.DatePostingRemoved IS NULL OR p.DatePostingRemoved > w.WeekEnding)) AS OpenPositions
FROM district_weeks w
