-- uses: retention_rates_by_campus
-- The five schools per district and year that lost the most staff.
-- final
SELECT LEAId, SchoolYearStart, Rank, EducationOrganizationId, Leavers, Staff FROM (
    SELECT o.LEAId, c.SchoolYearStart, c.EducationOrganizationId, c.Staff - c.SameSchool AS Leavers, c.Staff,
           row_number() OVER (PARTITION BY o.LEAId, c.SchoolYearStart
                              ORDER BY c.Staff - c.SameSchool DESC, c.EducationOrganizationId) AS Rank
    FROM (SELECT EducationOrganizationId, SchoolYearStart, count(*) AS Staff,
                 count(*) FILTER (WHERE r = 0) AS SameSchool FROM best GROUP BY ALL) c
    JOIN org o ON o.EducationOrganizationId = c.EducationOrganizationId AND o.OrganizationKind = 'School'
) WHERE Rank <= 5 AND Leavers > 0
