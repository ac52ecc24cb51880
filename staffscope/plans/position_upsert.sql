-- Current version of each job posting.
SELECT * FROM cur_position
