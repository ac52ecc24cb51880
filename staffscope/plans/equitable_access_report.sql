-- Share of new and of uncredentialed teachers met by the students of each race.
-- uses: race_representation_gap
teach AS (
    SELECT s.EducationOrganizationId AS org, s.SchoolYearStart, s.StaffUSI, bool_or(s.NewHire) AS fresh,
           NOT EXISTS (SELECT 1 FROM staff_credential c WHERE c.StaffUSI = s.StaffUSI
                       AND c.IssuanceDate <= make_date(s.SchoolYearStart + 1, 6, 30)
                       AND COALESCE(c.ExpirationDate, DATE '9999-12-31') >= greatest(make_date(s.SchoolYearStart, 7, 1), c.IssuanceDate)) AS bare
    FROM say s JOIN descriptor d ON d.DescriptorId = s.StaffClassificationDescriptorId AND d.CodeValue = 'Teacher'
    GROUP BY ALL
),
shares AS (
    SELECT org, SchoolYearStart, avg(fresh::INTEGER) AS fresh, avg(bare::INTEGER) AS bare FROM teach GROUP BY ALL
)
-- final
SELECT o.LEAId, s.SchoolYearStart, s.Race, count(*) AS Students, avg(t.fresh) AS NewTeacherExposure, avg(t.bare) AS UncredentialedExposure
FROM stud_lab s JOIN shares t USING (org, SchoolYearStart) JOIN org o ON o.EducationOrganizationId = s.org
GROUP BY ALL
