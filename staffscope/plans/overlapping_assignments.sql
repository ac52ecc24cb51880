-- Pairs of a person's current assignments at different organizations with overlapping dates.
ok AS (SELECT * FROM cur_assignment WHERE EndDate IS NULL OR EndDate >= BeginDate)
-- final
SELECT a.StaffUSI, a.EducationOrganizationId AS OrgA, a.StaffClassificationDescriptorId AS ClassA, a.BeginDate AS BeginA,
       b.EducationOrganizationId AS OrgB, b.StaffClassificationDescriptorId AS ClassB, b.BeginDate AS BeginB,
       greatest(a.BeginDate, b.BeginDate) AS OverlapStart,
       CASE WHEN a.EndDate IS NULL AND b.EndDate IS NULL THEN NULL
            ELSE least(COALESCE(a.EndDate, b.EndDate), COALESCE(b.EndDate, a.EndDate)) END AS OverlapEnd
FROM ok a JOIN ok b ON a.StaffUSI = b.StaffUSI AND a.EducationOrganizationId <> b.EducationOrganizationId
 AND (a.EducationOrganizationId, a.StaffClassificationDescriptorId, a.BeginDate)
   < (b.EducationOrganizationId, b.StaffClassificationDescriptorId, b.BeginDate)
 AND a.BeginDate <= COALESCE(b.EndDate, DATE '9999-12-31') AND b.BeginDate <= COALESCE(a.EndDate, DATE '9999-12-31')
