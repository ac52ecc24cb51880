-- Assignment years classified by the following school year.
SELECT StaffUSI, EducationOrganizationId, StaffClassificationDescriptorId, BeginDate, SchoolYearStart,
       Campus, District, RetentionStatus
FROM ret
