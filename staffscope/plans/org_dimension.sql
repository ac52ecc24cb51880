-- Flattened organizations.
SELECT o.EducationOrganizationId, o.OrganizationKind, o.Campus, o.LEAId, o.District,
       COALESCE((SELECT list(DISTINCT d.CodeValue ORDER BY d.CodeValue)
                 FROM (SELECT unnest(o.SchoolCategoryDescriptorIds) AS id) c
                 JOIN descriptor d ON d.DescriptorId = c.id), []::VARCHAR[]) AS Segments,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM edorg_address a
                              WHERE a.EducationOrganizationId = o.EducationOrganizationId))::INTEGER AS AddressCount
FROM org o
