-- Staff moving between schools across consecutive years.
ps AS (SELECT DISTINCT StaffUSI, SchoolYearStart, EducationOrganizationId AS org FROM say_org WHERE OrganizationKind = 'School')
-- final
SELECT a.SchoolYearStart, a.org AS FromSchoolId, b.org AS ToSchoolId,
       COALESCE(oa.LEAId = ob.LEAId, false) AS SameDistrict, count(DISTINCT a.StaffUSI) AS Staff
FROM ps a JOIN ps b ON b.StaffUSI = a.StaffUSI AND b.SchoolYearStart = a.SchoolYearStart + 1 AND b.org <> a.org
LEFT JOIN org oa ON oa.EducationOrganizationId = a.org
LEFT JOIN org ob ON ob.EducationOrganizationId = b.org
WHERE NOT EXISTS (SELECT 1 FROM ps c WHERE c.StaffUSI = a.StaffUSI AND c.SchoolYearStart = a.SchoolYearStart + 1 AND c.org = a.org)
GROUP BY ALL
