-- Current version of each staff assignment.
SELECT * FROM cur_assignment
