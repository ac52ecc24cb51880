-- Current version of each enrollment.
SELECT * FROM cur_enrollment
