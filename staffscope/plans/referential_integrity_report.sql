-- Per table and id column: rows checked, orphan rows and orphan values.
SELECT 'staff_race' AS table_name, 'StaffUSI' AS column_name, count(x.StaffUSI) AS rows_checked,
       count(x.StaffUSI) FILTER (WHERE x.StaffUSI NOT IN (SELECT StaffUSI FROM staff)) AS orphan_rows,
       count(DISTINCT x.StaffUSI) FILTER (WHERE x.StaffUSI NOT IN (SELECT StaffUSI FROM staff)) AS orphan_values
FROM (SELECT DISTINCT * FROM staff_race) x
UNION ALL
SELECT 'staff_assignment' AS table_name, 'StaffUSI' AS column_name, count(x.StaffUSI) AS rows_checked,
       count(x.StaffUSI) FILTER (WHERE x.StaffUSI NOT IN (SELECT StaffUSI FROM staff)) AS orphan_rows,
       count(DISTINCT x.StaffUSI) FILTER (WHERE x.StaffUSI NOT IN (SELECT StaffUSI FROM staff)) AS orphan_values
FROM cur_assignment x
UNION ALL
SELECT 'staff_subject' AS table_name, 'StaffUSI' AS column_name, count(x.StaffUSI) AS rows_checked,
       count(x.StaffUSI) FILTER (WHERE x.StaffUSI NOT IN (SELECT StaffUSI FROM staff)) AS orphan_rows,
       count(DISTINCT x.StaffUSI) FILTER (WHERE x.StaffUSI NOT IN (SELECT StaffUSI FROM staff)) AS orphan_values
FROM (SELECT DISTINCT * FROM staff_subject) x
UNION ALL
SELECT 'staff_credential' AS table_name, 'StaffUSI' AS column_name, count(x.StaffUSI) AS rows_checked,
       count(x.StaffUSI) FILTER (WHERE x.StaffUSI NOT IN (SELECT StaffUSI FROM staff)) AS orphan_rows,
       count(DISTINCT x.StaffUSI) FILTER (WHERE x.StaffUSI NOT IN (SELECT StaffUSI FROM staff)) AS orphan_values
FROM (SELECT DISTINCT * FROM staff_credential) x
UNION ALL
SELECT 'enrollment' AS table_name, 'StudentUSI' AS column_name, count(x.StudentUSI) AS rows_checked,
       count(x.StudentUSI) FILTER (WHERE x.StudentUSI NOT IN (SELECT StudentUSI FROM student)) AS orphan_rows,
       count(DISTINCT x.StudentUSI) FILTER (WHERE x.StudentUSI NOT IN (SELECT StudentUSI FROM student)) AS orphan_values
FROM cur_enrollment x
UNION ALL
SELECT 'student_race' AS table_name, 'StudentUSI' AS column_name, count(x.StudentUSI) AS rows_checked,
       count(x.StudentUSI) FILTER (WHERE x.StudentUSI NOT IN (SELECT StudentUSI FROM student)) AS orphan_rows,
       count(DISTINCT x.StudentUSI) FILTER (WHERE x.StudentUSI NOT IN (SELECT StudentUSI FROM student)) AS orphan_values
FROM (SELECT DISTINCT * FROM student_race) x
UNION ALL
SELECT 'edorg' AS table_name, 'LocalEducationAgencyId' AS column_name, count(x.LocalEducationAgencyId) AS rows_checked,
       count(x.LocalEducationAgencyId) FILTER (WHERE x.LocalEducationAgencyId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_rows,
       count(DISTINCT x.LocalEducationAgencyId) FILTER (WHERE x.LocalEducationAgencyId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_values
FROM (SELECT DISTINCT * FROM edorg) x
UNION ALL
SELECT 'staff_assignment' AS table_name, 'EducationOrganizationId' AS column_name, count(x.EducationOrganizationId) AS rows_checked,
       count(x.EducationOrganizationId) FILTER (WHERE x.EducationOrganizationId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_rows,
       count(DISTINCT x.EducationOrganizationId) FILTER (WHERE x.EducationOrganizationId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_values
FROM cur_assignment x
UNION ALL
SELECT 'staff_subject' AS table_name, 'SchoolId' AS column_name, count(x.SchoolId) AS rows_checked,
       count(x.SchoolId) FILTER (WHERE x.SchoolId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_rows,
       count(DISTINCT x.SchoolId) FILTER (WHERE x.SchoolId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_values
FROM (SELECT DISTINCT * FROM staff_subject) x
UNION ALL
SELECT 'enrollment' AS table_name, 'SchoolId' AS column_name, count(x.SchoolId) AS rows_checked,
       count(x.SchoolId) FILTER (WHERE x.SchoolId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_rows,
       count(DISTINCT x.SchoolId) FILTER (WHERE x.SchoolId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_values
FROM cur_enrollment x
UNION ALL
SELECT 'student_race' AS table_name, 'EducationOrganizationId' AS column_name, count(x.EducationOrganizationId) AS rows_checked,
       count(x.EducationOrganizationId) FILTER (WHERE x.EducationOrganizationId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_rows,
       count(DISTINCT x.EducationOrganizationId) FILTER (WHERE x.EducationOrganizationId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_values
FROM (SELECT DISTINCT * FROM student_race) x
UNION ALL
SELECT 'open_position' AS table_name, 'EducationOrganizationId' AS column_name, count(x.EducationOrganizationId) AS rows_checked,
       count(x.EducationOrganizationId) FILTER (WHERE x.EducationOrganizationId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_rows,
       count(DISTINCT x.EducationOrganizationId) FILTER (WHERE x.EducationOrganizationId NOT IN (SELECT EducationOrganizationId FROM edorg)) AS orphan_values
FROM cur_position x
UNION ALL
SELECT 'staff_race' AS table_name, 'RaceDescriptorId' AS column_name, count(x.RaceDescriptorId) AS rows_checked,
       count(x.RaceDescriptorId) FILTER (WHERE x.RaceDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_rows,
       count(DISTINCT x.RaceDescriptorId) FILTER (WHERE x.RaceDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_values
FROM (SELECT DISTINCT * FROM staff_race) x
UNION ALL
SELECT 'staff_assignment' AS table_name, 'StaffClassificationDescriptorId' AS column_name, count(x.StaffClassificationDescriptorId) AS rows_checked,
       count(x.StaffClassificationDescriptorId) FILTER (WHERE x.StaffClassificationDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_rows,
       count(DISTINCT x.StaffClassificationDescriptorId) FILTER (WHERE x.StaffClassificationDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_values
FROM cur_assignment x
UNION ALL
SELECT 'staff_subject' AS table_name, 'AcademicSubjectDescriptorId' AS column_name, count(x.AcademicSubjectDescriptorId) AS rows_checked,
       count(x.AcademicSubjectDescriptorId) FILTER (WHERE x.AcademicSubjectDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_rows,
       count(DISTINCT x.AcademicSubjectDescriptorId) FILTER (WHERE x.AcademicSubjectDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_values
FROM (SELECT DISTINCT * FROM staff_subject) x
UNION ALL
SELECT 'staff_credential' AS table_name, 'TeachingCredentialDescriptorId' AS column_name, count(x.TeachingCredentialDescriptorId) AS rows_checked,
       count(x.TeachingCredentialDescriptorId) FILTER (WHERE x.TeachingCredentialDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_rows,
       count(DISTINCT x.TeachingCredentialDescriptorId) FILTER (WHERE x.TeachingCredentialDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_values
FROM (SELECT DISTINCT * FROM staff_credential) x
UNION ALL
SELECT 'enrollment' AS table_name, 'EntryGradeLevelDescriptorId' AS column_name, count(x.EntryGradeLevelDescriptorId) AS rows_checked,
       count(x.EntryGradeLevelDescriptorId) FILTER (WHERE x.EntryGradeLevelDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_rows,
       count(DISTINCT x.EntryGradeLevelDescriptorId) FILTER (WHERE x.EntryGradeLevelDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_values
FROM cur_enrollment x
UNION ALL
SELECT 'student_race' AS table_name, 'RaceDescriptorId' AS column_name, count(x.RaceDescriptorId) AS rows_checked,
       count(x.RaceDescriptorId) FILTER (WHERE x.RaceDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_rows,
       count(DISTINCT x.RaceDescriptorId) FILTER (WHERE x.RaceDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_values
FROM (SELECT DISTINCT * FROM student_race) x
UNION ALL
SELECT 'open_position' AS table_name, 'StaffClassificationDescriptorId' AS column_name, count(x.StaffClassificationDescriptorId) AS rows_checked,
       count(x.StaffClassificationDescriptorId) FILTER (WHERE x.StaffClassificationDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_rows,
       count(DISTINCT x.StaffClassificationDescriptorId) FILTER (WHERE x.StaffClassificationDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_values
FROM cur_position x
UNION ALL
SELECT 'open_position' AS table_name, 'PostingResultDescriptorId' AS column_name, count(x.PostingResultDescriptorId) AS rows_checked,
       count(x.PostingResultDescriptorId) FILTER (WHERE x.PostingResultDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_rows,
       count(DISTINCT x.PostingResultDescriptorId) FILTER (WHERE x.PostingResultDescriptorId NOT IN (SELECT DescriptorId FROM descriptor)) AS orphan_values
FROM cur_position x
