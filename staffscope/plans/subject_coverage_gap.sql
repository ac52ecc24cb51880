-- Staff teaching each subject against postings for it, per school and year.
sc AS (
    SELECT ss.SchoolId, d.CodeValue AS Subject, s.SchoolYearStart, count(DISTINCT ss.StaffUSI) AS n
    FROM staff_subject ss JOIN descriptor d ON d.DescriptorId = ss.AcademicSubjectDescriptorId
    JOIN say s ON s.StaffUSI = ss.StaffUSI AND s.EducationOrganizationId = ss.SchoolId
    GROUP BY ALL
),
pc AS (
    SELECT p.EducationOrganizationId AS SchoolId, d.CodeValue AS Subject, m.SchoolYearStart,
           count(DISTINCT p.RequisitionNumber) AS n
    FROM (SELECT EducationOrganizationId, RequisitionNumber, unnest(AcademicSubjectDescriptorIds) AS sid FROM cur_position) p
    JOIN descriptor d ON d.DescriptorId = p.sid
    JOIN pm m ON m.EducationOrganizationId = p.EducationOrganizationId AND m.RequisitionNumber = p.RequisitionNumber
    WHERE m.SchoolYearStart IS NOT NULL
    GROUP BY ALL
)
-- final
SELECT COALESCE(sc.SchoolId, pc.SchoolId) AS SchoolId, COALESCE(sc.Subject, pc.Subject) AS Subject,
       COALESCE(sc.SchoolYearStart, pc.SchoolYearStart) AS SchoolYearStart,
       COALESCE(sc.n, 0) AS StaffCount, COALESCE(pc.n, 0) AS Postings
FROM sc FULL JOIN pc ON sc.SchoolId = pc.SchoolId AND sc.Subject = pc.Subject AND sc.SchoolYearStart = pc.SchoolYearStart
