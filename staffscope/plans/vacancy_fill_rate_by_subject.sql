-- Postings per academic subject and hiring year, the share that ended filled,
-- and the mean days open of the filled ones.
subj AS (
    SELECT DISTINCT p.EducationOrganizationId, p.RequisitionNumber, p.DatePosted, p.DatePostingRemoved,
           COALESCE(r.CodeValue = 'Filled', false) AS filled,
           COALESCE(d.CodeValue, 'None') AS Subject
    FROM cur_position p
    LEFT JOIN descriptor r ON r.DescriptorId = p.PostingResultDescriptorId
    LEFT JOIN (SELECT EducationOrganizationId, RequisitionNumber, unnest(AcademicSubjectDescriptorIds) AS sid
               FROM cur_position) s
           ON s.EducationOrganizationId = p.EducationOrganizationId AND s.RequisitionNumber = p.RequisitionNumber
    LEFT JOIN descriptor d ON d.DescriptorId = s.sid
    WHERE p.DatePosted IS NOT NULL
)
-- final
SELECT Subject, year(DatePosted) - CASE WHEN month(DatePosted) < 8 THEN 1 ELSE 0 END AS SchoolYearStart,
       count(*) AS Postings, count(*) FILTER (WHERE filled) AS Filled,
       count(*) FILTER (WHERE filled) / count(*) AS FillRate,
       avg(CASE WHEN filled AND DatePostingRemoved >= DatePosted THEN DatePostingRemoved - DatePosted END)
         AS MeanDaysOpenFilled
FROM subj
GROUP BY ALL
