-- Current assignments per school year with their flags.
SELECT StaffUSI, EducationOrganizationId, StaffClassificationDescriptorId, BeginDate, EndDate,
       SchoolYearStart, ExitsThisYear, NewHire, NearRetirement
FROM say
