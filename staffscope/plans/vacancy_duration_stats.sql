-- Days posted of closed positions per district, classification and year.
SELECT o.LEAId, d.CodeValue AS AssignmentType,
       year(p.DatePosted) - CASE WHEN month(p.DatePosted) < 8 THEN 1 ELSE 0 END AS SchoolYearStart,
       count(*) AS Postings, avg(p.DatePostingRemoved - p.DatePosted) AS MeanDays,
       min(p.DatePostingRemoved - p.DatePosted)::INTEGER AS MinDays,
       quantile_disc(p.DatePostingRemoved - p.DatePosted, 0.5)::INTEGER AS MedianDays,
       max(p.DatePostingRemoved - p.DatePosted)::INTEGER AS MaxDays
FROM cur_position p
LEFT JOIN org o ON o.EducationOrganizationId = p.EducationOrganizationId
LEFT JOIN descriptor d ON d.DescriptorId = p.StaffClassificationDescriptorId
WHERE p.DatePosted IS NOT NULL AND p.DatePostingRemoved IS NOT NULL AND p.DatePostingRemoved >= p.DatePosted
GROUP BY ALL
