-- Coded values missing from the dictionary or from another code family.
uses AS (
SELECT 'edorg' AS table_name, 'SchoolCategoryDescriptorIds' AS column_name, 'SchoolCategory' AS fam, unnest(x.SchoolCategoryDescriptorIds) AS id FROM (SELECT DISTINCT * FROM edorg) x
UNION ALL
SELECT 'edorg_address' AS table_name, 'AddressTypeDescriptorId' AS column_name, 'AddressType' AS fam, x.AddressTypeDescriptorId AS id FROM (SELECT DISTINCT * FROM edorg_address) x
UNION ALL
SELECT 'staff_race' AS table_name, 'RaceDescriptorId' AS column_name, 'Race' AS fam, x.RaceDescriptorId AS id FROM (SELECT DISTINCT * FROM staff_race) x
UNION ALL
SELECT 'staff_assignment' AS table_name, 'StaffClassificationDescriptorId' AS column_name, 'StaffClassification' AS fam, x.StaffClassificationDescriptorId AS id FROM cur_assignment x
UNION ALL
SELECT 'staff_subject' AS table_name, 'AcademicSubjectDescriptorId' AS column_name, 'AcademicSubject' AS fam, x.AcademicSubjectDescriptorId AS id FROM (SELECT DISTINCT * FROM staff_subject) x
UNION ALL
SELECT 'staff_credential' AS table_name, 'TeachingCredentialDescriptorId' AS column_name, 'TeachingCredential' AS fam, x.TeachingCredentialDescriptorId AS id FROM (SELECT DISTINCT * FROM staff_credential) x
UNION ALL
SELECT 'enrollment' AS table_name, 'EntryGradeLevelDescriptorId' AS column_name, 'GradeLevel' AS fam, x.EntryGradeLevelDescriptorId AS id FROM cur_enrollment x
UNION ALL
SELECT 'student_race' AS table_name, 'RaceDescriptorId' AS column_name, 'Race' AS fam, x.RaceDescriptorId AS id FROM (SELECT DISTINCT * FROM student_race) x
UNION ALL
SELECT 'open_position' AS table_name, 'StaffClassificationDescriptorId' AS column_name, 'StaffClassification' AS fam, x.StaffClassificationDescriptorId AS id FROM cur_position x
UNION ALL
SELECT 'open_position' AS table_name, 'PostingResultDescriptorId' AS column_name, 'PostingResult' AS fam, x.PostingResultDescriptorId AS id FROM cur_position x
UNION ALL
SELECT 'open_position' AS table_name, 'AcademicSubjectDescriptorIds' AS column_name, 'AcademicSubject' AS fam, unnest(x.AcademicSubjectDescriptorIds) AS id FROM cur_position x
)
-- final
SELECT u.table_name, u.column_name, u.id AS DescriptorId,
       CASE WHEN d.DescriptorId IS NULL THEN 'unknown' ELSE 'wrong_family' END AS problem, count(*) AS row_count
FROM uses u LEFT JOIN descriptor d ON d.DescriptorId = u.id
WHERE u.id IS NOT NULL AND (d.DescriptorId IS NULL OR NOT ends_with(d.Namespace, u.fam || 'Descriptor'))
GROUP BY ALL
