-- Days from posting to the start of the filling assignment, per district,
-- classification and hiring year of the posting.
-- uses: vacancy_fill_match
-- final
SELECT o.LEAId, o.District, d.CodeValue AS AssignmentType,
       year(f.DatePosted) - CASE WHEN month(f.DatePosted) < 8 THEN 1 ELSE 0 END AS SchoolYearStart,
       count(*) AS FilledPostings, count(c.StaffUSI) AS MatchedPostings,
       avg(c.BeginDate - f.DatePosted) AS MeanDaysToStart,
       quantile_disc(c.BeginDate - f.DatePosted, 0.5)::INTEGER AS MedianDaysToStart,
       max(c.BeginDate - f.DatePosted)::INTEGER AS MaxDaysToStart
FROM filled f
LEFT JOIN cand c
  ON c.EducationOrganizationId = f.EducationOrganizationId AND c.RequisitionNumber = f.RequisitionNumber AND c.rn = 1
LEFT JOIN org o ON o.EducationOrganizationId = f.EducationOrganizationId
LEFT JOIN descriptor d ON d.DescriptorId = f.StaffClassificationDescriptorId
GROUP BY ALL
