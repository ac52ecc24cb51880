-- Distinct staff at campus, district and system level per school year.
SELECT 'campus' AS Level, LEAId, EducationOrganizationId, SchoolYearStart, count(DISTINCT StaffUSI) AS Staff
FROM say_org GROUP BY LEAId, EducationOrganizationId, SchoolYearStart
UNION ALL
SELECT 'district', LEAId, NULL, SchoolYearStart, count(DISTINCT StaffUSI) FROM say_org GROUP BY LEAId, SchoolYearStart
UNION ALL
SELECT 'all', NULL, NULL, SchoolYearStart, count(DISTINCT StaffUSI) FROM say_org GROUP BY SchoolYearStart
