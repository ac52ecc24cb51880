-- uses: retention_rates_by_district
-- Staff, students, retention, retirement exposure and vacancies per district and year.
near AS (
    SELECT LEAId, SchoolYearStart,
           count(DISTINCT CASE WHEN NearRetirement THEN StaffUSI END) / count(DISTINCT StaffUSI) AS share
    FROM say_org WHERE LEAId IS NOT NULL GROUP BY ALL
),
stu AS (
    SELECT o.LEAId, e.SchoolYearStart, count(DISTINCT e.StudentUSI) AS n
    FROM sey e JOIN org o ON o.EducationOrganizationId = e.SchoolId GROUP BY ALL
),
vac AS (
    SELECT o.LEAId, p.SchoolYearStart, count(DISTINCT (p.EducationOrganizationId, p.RequisitionNumber)) AS n
    FROM pm p JOIN org o ON o.EducationOrganizationId = p.EducationOrganizationId
    WHERE p.SchoolYearStart IS NOT NULL GROUP BY ALL
),
keys AS (
    SELECT LEAId, SchoolYearStart FROM rrd UNION SELECT LEAId, SchoolYearStart FROM near
    UNION SELECT LEAId, SchoolYearStart FROM stu UNION SELECT LEAId, SchoolYearStart FROM vac
)
-- final
SELECT k.LEAId, d.District, k.SchoolYearStart, COALESCE(r.Staff, 0) AS Staff, COALESCE(stu.n, 0) AS Students,
       r.RetentionRate, near.share AS NearRetirementShare, COALESCE(vac.n, 0) AS VacantPositions
FROM keys k
LEFT JOIN org d ON d.EducationOrganizationId = k.LEAId
LEFT JOIN rrd r ON r.LEAId = k.LEAId AND r.SchoolYearStart = k.SchoolYearStart
LEFT JOIN near ON near.LEAId = k.LEAId AND near.SchoolYearStart = k.SchoolYearStart
LEFT JOIN stu ON stu.LEAId = k.LEAId AND stu.SchoolYearStart = k.SchoolYearStart
LEFT JOIN vac ON vac.LEAId = k.LEAId AND vac.SchoolYearStart = k.SchoolYearStart
