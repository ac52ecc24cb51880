-- Filled postings matched to the first assignment starting around the posting period.
filled AS (
    SELECT p.* FROM cur_position p JOIN descriptor d ON d.DescriptorId = p.PostingResultDescriptorId
    WHERE d.CodeValue = 'Filled' AND p.DatePosted IS NOT NULL AND p.DatePostingRemoved IS NOT NULL
),
cand AS (
    SELECT f.EducationOrganizationId, f.RequisitionNumber, a.StaffUSI, a.BeginDate,
           row_number() OVER (PARTITION BY f.EducationOrganizationId, f.RequisitionNumber
                              ORDER BY a.BeginDate, a.StaffUSI) AS rn
    FROM filled f JOIN cur_assignment a
      ON a.EducationOrganizationId = f.EducationOrganizationId
     AND a.StaffClassificationDescriptorId = f.StaffClassificationDescriptorId
     AND a.BeginDate BETWEEN f.DatePosted AND f.DatePostingRemoved + 60
)
-- final
SELECT f.EducationOrganizationId, f.RequisitionNumber, f.DatePosted, f.DatePostingRemoved,
       c.StaffUSI, c.BeginDate, (c.BeginDate - f.DatePosted)::INTEGER AS DaysToStart
FROM filled f LEFT JOIN cand c
  ON c.EducationOrganizationId = f.EducationOrganizationId AND c.RequisitionNumber = f.RequisitionNumber AND c.rn = 1
