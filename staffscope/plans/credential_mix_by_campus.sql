-- Distinct staff per organization, year and credential type.
SELECT p.EducationOrganizationId, p.SchoolYearStart, COALESCE(t.CredentialType, 'None') AS CredentialType,
       count(DISTINCT p.StaffUSI) AS Staff
FROM (SELECT DISTINCT EducationOrganizationId, SchoolYearStart, StaffUSI FROM say) p
LEFT JOIN (SELECT DISTINCT c.StaffUSI, COALESCE(d.ShortDescription, 'None') AS CredentialType
           FROM staff_credential c LEFT JOIN descriptor d ON d.DescriptorId = c.TeachingCredentialDescriptorId) t
       ON t.StaffUSI = p.StaffUSI
GROUP BY ALL
