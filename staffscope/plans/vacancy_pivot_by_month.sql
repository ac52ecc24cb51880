-- District-month vacancy counts, one column per academic month.
dm AS (
    SELECT o.LEAId, o.District, p.SchoolYearStart, p.Session,
           count(DISTINCT (p.EducationOrganizationId, p.RequisitionNumber)) AS n
    FROM pm p LEFT JOIN org o ON o.EducationOrganizationId = p.EducationOrganizationId GROUP BY ALL
)
-- final
SELECT LEAId, District, SchoolYearStart,
       COALESCE(sum(n) FILTER (WHERE Session = 'August'), 0)::BIGINT AS August, COALESCE(sum(n) FILTER (WHERE Session = 'September'), 0)::BIGINT AS September,
       COALESCE(sum(n) FILTER (WHERE Session = 'October'), 0)::BIGINT AS October, COALESCE(sum(n) FILTER (WHERE Session = 'November'), 0)::BIGINT AS November,
       COALESCE(sum(n) FILTER (WHERE Session = 'December'), 0)::BIGINT AS December, COALESCE(sum(n) FILTER (WHERE Session = 'January'), 0)::BIGINT AS January,
       COALESCE(sum(n) FILTER (WHERE Session = 'February'), 0)::BIGINT AS February, COALESCE(sum(n) FILTER (WHERE Session = 'March'), 0)::BIGINT AS March,
       COALESCE(sum(n) FILTER (WHERE Session = 'April'), 0)::BIGINT AS April, COALESCE(sum(n) FILTER (WHERE Session = 'May'), 0)::BIGINT AS May,
       COALESCE(sum(n) FILTER (WHERE Session = 'June'), 0)::BIGINT AS June, COALESCE(sum(n) FILTER (WHERE Session = 'July'), 0)::BIGINT AS July
FROM dm GROUP BY ALL
