-- Assignments in force on the as-of date.
SELECT a.StaffUSI, a.EducationOrganizationId, a.StaffClassificationDescriptorId, a.BeginDate,
       s.FirstName, s.LastSurname, o.Campus, o.District, d.CodeValue AS AssignmentType
FROM cur_assignment a
LEFT JOIN staff s ON s.StaffUSI = a.StaffUSI
LEFT JOIN org o ON o.EducationOrganizationId = a.EducationOrganizationId
LEFT JOIN descriptor d ON d.DescriptorId = a.StaffClassificationDescriptorId, params
WHERE a.BeginDate <= params.as_of AND (a.EndDate IS NULL OR a.EndDate >= params.as_of)
