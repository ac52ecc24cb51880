-- Distinct vacant positions per subject, year and academic month.
subj AS (
    SELECT DISTINCT c.EducationOrganizationId, c.RequisitionNumber, COALESCE(d.CodeValue, 'None') AS Subject
    FROM cur_position c
    LEFT JOIN (SELECT EducationOrganizationId, RequisitionNumber, unnest(AcademicSubjectDescriptorIds) AS sid
               FROM cur_position) u
           ON u.EducationOrganizationId = c.EducationOrganizationId AND u.RequisitionNumber = c.RequisitionNumber
    LEFT JOIN descriptor d ON d.DescriptorId = u.sid
)
-- final
SELECT s.Subject, p.SchoolYearStart, p.MonthNumber,
       count(DISTINCT (p.EducationOrganizationId, p.RequisitionNumber)) AS VacantPositions
FROM pm p JOIN subj s ON s.EducationOrganizationId = p.EducationOrganizationId AND s.RequisitionNumber = p.RequisitionNumber
GROUP BY ALL
