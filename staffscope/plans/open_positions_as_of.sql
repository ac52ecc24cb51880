-- Positions open on the as-of date.
SELECT p.EducationOrganizationId, p.RequisitionNumber, o.Campus, o.District, d.CodeValue AS AssignmentType,
       p.DatePosted, (params.as_of - p.DatePosted)::INTEGER AS DaysOpen
FROM cur_position p
LEFT JOIN org o ON o.EducationOrganizationId = p.EducationOrganizationId
LEFT JOIN descriptor d ON d.DescriptorId = p.StaffClassificationDescriptorId, params
WHERE p.DatePosted IS NOT NULL AND p.DatePosted <= params.as_of
  AND (p.DatePostingRemoved IS NULL OR p.DatePostingRemoved > params.as_of)
