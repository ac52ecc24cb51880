-- Staff race mix against student race mix per organization and year.
staff_lab AS (
    SELECT p.EducationOrganizationId AS org, p.SchoolYearStart, p.StaffUSI,
           CASE WHEN r.n IS NULL THEN 'None' WHEN r.n > 1 THEN 'Multiple' ELSE COALESCE(d.CodeValue, 'None') END AS Race
    FROM (SELECT DISTINCT EducationOrganizationId, SchoolYearStart, StaffUSI FROM say) p
    LEFT JOIN (SELECT StaffUSI, count(DISTINCT RaceDescriptorId) AS n, min(RaceDescriptorId) AS code
               FROM staff_race GROUP BY StaffUSI) r ON r.StaffUSI = p.StaffUSI
    LEFT JOIN descriptor d ON d.DescriptorId = r.code
),
stud_lab AS (
    SELECT p.SchoolId AS org, p.SchoolYearStart, p.StudentUSI,
           CASE WHEN r.n IS NULL THEN 'None' WHEN r.n > 1 THEN 'Multiple' ELSE COALESCE(d.CodeValue, 'None') END AS Race
    FROM (SELECT DISTINCT SchoolId, SchoolYearStart, StudentUSI FROM sey) p
    LEFT JOIN edorg e ON e.EducationOrganizationId = p.SchoolId
    LEFT JOIN (SELECT StudentUSI, EducationOrganizationId, count(DISTINCT RaceDescriptorId) AS n,
                      min(RaceDescriptorId) AS code FROM student_race GROUP BY ALL) r
           ON r.StudentUSI = p.StudentUSI AND r.EducationOrganizationId = e.LocalEducationAgencyId
    LEFT JOIN descriptor d ON d.DescriptorId = r.code
),
tot AS (
    SELECT a.org, a.SchoolYearStart, a.n AS sn, b.n AS un
    FROM (SELECT org, SchoolYearStart, count(*) AS n FROM staff_lab GROUP BY ALL) a
    JOIN (SELECT org, SchoolYearStart, count(*) AS n FROM stud_lab GROUP BY ALL) b USING (org, SchoolYearStart)
),
races AS (SELECT org, SchoolYearStart, Race FROM staff_lab UNION SELECT org, SchoolYearStart, Race FROM stud_lab)
-- final
SELECT r.org AS EducationOrganizationId, r.SchoolYearStart, r.Race,
       (SELECT count(*) FROM staff_lab s WHERE s.org = r.org AND s.SchoolYearStart = r.SchoolYearStart AND s.Race = r.Race) / t.sn AS StaffShare,
       (SELECT count(*) FROM stud_lab s WHERE s.org = r.org AND s.SchoolYearStart = r.SchoolYearStart AND s.Race = r.Race) / t.un AS StudentShare,
       (SELECT count(*) FROM staff_lab s WHERE s.org = r.org AND s.SchoolYearStart = r.SchoolYearStart AND s.Race = r.Race) / t.sn
       - (SELECT count(*) FROM stud_lab s WHERE s.org = r.org AND s.SchoolYearStart = r.SchoolYearStart AND s.Race = r.Race) / t.un AS Gap
FROM races r JOIN tot t ON t.org = r.org AND t.SchoolYearStart = r.SchoolYearStart
