-- Prior experience of each organization's staff per year.
SELECT p.EducationOrganizationId, p.SchoolYearStart, count(*) AS Staff,
       count(st.YearsOfPriorTeachingExperience) AS Reported,
       avg(CAST(st.YearsOfPriorTeachingExperience AS DOUBLE)) AS MeanExperience,
       min(st.YearsOfPriorTeachingExperience) AS MinExperience,
       max(st.YearsOfPriorTeachingExperience) AS MaxExperience
FROM (SELECT DISTINCT EducationOrganizationId, SchoolYearStart, StaffUSI FROM say) p
LEFT JOIN staff st ON st.StaffUSI = p.StaffUSI
GROUP BY p.EducationOrganizationId, p.SchoolYearStart
