-- Distinct new hires per organization and school year.
SELECT EducationOrganizationId, SchoolYearStart, count(DISTINCT StaffUSI) AS NewHires
FROM say WHERE NewHire GROUP BY EducationOrganizationId, SchoolYearStart
