-- Current fact rows breaking a validity rule.
SELECT 'staff_assignment' AS source_table,
       concat_ws('|', StaffUSI, EducationOrganizationId, StaffClassificationDescriptorId, strftime(BeginDate, '%Y-%m-%d')) AS row_key,
       'end_before_begin' AS rule, BeginDate AS begin_value, EndDate AS end_value
FROM cur_assignment WHERE EndDate < BeginDate
UNION ALL
SELECT 'enrollment', concat_ws('|', StudentUSI, SchoolId, strftime(EntryDate, '%Y-%m-%d')), 'end_before_begin',
       EntryDate, ExitWithdrawDate
FROM cur_enrollment WHERE ExitWithdrawDate < EntryDate
UNION ALL
SELECT 'open_position', concat_ws('|', EducationOrganizationId, RequisitionNumber), 'end_before_begin',
       DatePosted, DatePostingRemoved
FROM cur_position WHERE DatePostingRemoved < DatePosted
UNION ALL
SELECT 'open_position', concat_ws('|', EducationOrganizationId, RequisitionNumber), 'missing_posted_date',
       NULL, DatePostingRemoved
FROM cur_position WHERE DatePosted IS NULL
