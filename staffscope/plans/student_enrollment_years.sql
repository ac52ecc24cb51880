-- Current enrollments per school year.
SELECT StudentUSI, SchoolId, EntryDate, ExitWithdrawDate, SchoolYearStart, IsOpen FROM sey
