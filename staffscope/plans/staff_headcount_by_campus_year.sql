-- Distinct staff and teachers per organization and school year.
SELECT s.EducationOrganizationId, s.SchoolYearStart, o.Campus, o.District,
       count(DISTINCT s.StaffUSI) AS Staff,
       count(DISTINCT CASE WHEN d.CodeValue = 'Teacher' THEN s.StaffUSI END) AS Teachers
FROM say s
LEFT JOIN org o ON o.EducationOrganizationId = s.EducationOrganizationId
LEFT JOIN descriptor d ON d.DescriptorId = s.StaffClassificationDescriptorId
GROUP BY s.EducationOrganizationId, s.SchoolYearStart, o.Campus, o.District
