-- People with several current assignments starting the same day.
SELECT StaffUSI, BeginDate, count(*)::INTEGER AS AssignmentCount,
       list(DISTINCT EducationOrganizationId ORDER BY EducationOrganizationId) AS Organizations,
       (count(*) * count(*))::INTEGER AS SnapshotRowsPerYear
FROM cur_assignment GROUP BY StaffUSI, BeginDate HAVING count(*) > 1
