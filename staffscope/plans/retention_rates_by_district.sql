-- Share of each district's staff who stayed in the district.
best_d AS (
    SELECT o.LEAId, r.SchoolYearStart, r.StaffUSI,
           min(CASE r.RetentionStatus WHEN 'RetainedDistrictAndSchool' THEN 0 WHEN 'RetainedDistrictNotSchool' THEN 1
                   WHEN 'NoLongerInDistrict' THEN 2 WHEN 'NoLongerInCounty' THEN 3 ELSE 4 END) AS r
    FROM ret r JOIN org o ON o.EducationOrganizationId = r.EducationOrganizationId GROUP BY ALL
),
rrd AS (
    SELECT LEAId, SchoolYearStart, count(*) AS Staff, count(*) FILTER (WHERE r <= 1) AS StayedInDistrict,
           count(*) FILTER (WHERE r = 2) AS LeftDistrict, count(*) FILTER (WHERE r = 3) AS LeftCounty,
           count(*) FILTER (WHERE r = 4) AS Errors,
           (count(*) FILTER (WHERE r <= 1)) / count(*) AS RetentionRate
    FROM best_d GROUP BY LEAId, SchoolYearStart
)
-- final
SELECT * FROM rrd
