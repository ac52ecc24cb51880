-- Staff per organization and year by their best next-year status.
best AS (
    SELECT EducationOrganizationId, SchoolYearStart, StaffUSI,
           min(CASE RetentionStatus WHEN 'RetainedDistrictAndSchool' THEN 0 WHEN 'RetainedDistrictNotSchool' THEN 1
                   WHEN 'NoLongerInDistrict' THEN 2 WHEN 'NoLongerInCounty' THEN 3 ELSE 4 END) AS r
    FROM ret GROUP BY ALL
)
-- final
SELECT EducationOrganizationId, SchoolYearStart, count(*) AS Staff,
       count(*) FILTER (WHERE r = 0) AS SameSchool, count(*) FILTER (WHERE r = 1) AS SameDistrict,
       count(*) FILTER (WHERE r = 2) AS OtherDistrict, count(*) FILTER (WHERE r = 3) AS LeftCounty,
       count(*) FILTER (WHERE r = 4) AS Errors,
       (count(*) FILTER (WHERE r = 0)) / count(*) AS RetentionRate
FROM best GROUP BY EducationOrganizationId, SchoolYearStart
