-- Shared building blocks of the reference SQL (DuckDB dialect): the as-of date,
-- current versions of the three fact extracts, the organization dimension and
-- the yearly / monthly expansions. Each query file continues this WITH list.
params AS (
    SELECT max(CAST(LastModifiedDate AS DATE)) AS as_of
    FROM (
        SELECT LastModifiedDate FROM staff_assignment
        UNION ALL SELECT LastModifiedDate FROM enrollment
        UNION ALL SELECT LastModifiedDate FROM open_position
    )
),
years AS (
    SELECT range::INTEGER AS Y FROM range(1900, 2200)
),
cur_assignment AS (
    SELECT StaffUSI, EducationOrganizationId, StaffClassificationDescriptorId, BeginDate, EndDate,
           PositionTitle, LastModifiedDate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY StaffUSI, EducationOrganizationId, StaffClassificationDescriptorId, BeginDate
            ORDER BY LastModifiedDate DESC, (EndDate IS NULL) DESC, EndDate DESC NULLS LAST,
                     PositionTitle DESC NULLS LAST) AS rn
        FROM staff_assignment
    ) WHERE rn = 1
),
cur_enrollment AS (
    SELECT StudentUSI, SchoolId, EntryDate, ExitWithdrawDate, EntryGradeLevelDescriptorId, LastModifiedDate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY StudentUSI, SchoolId, EntryDate
            ORDER BY LastModifiedDate DESC, (ExitWithdrawDate IS NULL) DESC, ExitWithdrawDate DESC NULLS LAST,
                     EntryGradeLevelDescriptorId DESC NULLS LAST) AS rn
        FROM enrollment
    ) WHERE rn = 1
),
cur_position AS (
    SELECT EducationOrganizationId, RequisitionNumber, StaffClassificationDescriptorId, PositionTitle,
           DatePosted, DatePostingRemoved, PostingResultDescriptorId, AcademicSubjectDescriptorIds,
           LastModifiedDate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY EducationOrganizationId, RequisitionNumber
            ORDER BY LastModifiedDate DESC, (DatePostingRemoved IS NOT NULL) DESC,
                     DatePostingRemoved DESC NULLS LAST, PositionTitle DESC NULLS LAST,
                     StaffClassificationDescriptorId DESC NULLS LAST, DatePosted DESC NULLS LAST,
                     PostingResultDescriptorId DESC NULLS LAST) AS rn
        FROM open_position
    ) WHERE rn = 1
),
org AS (
    SELECT o.EducationOrganizationId, o.OrganizationKind, o.NameOfInstitution AS Campus,
           o.LocalEducationAgencyId, o.SchoolCategoryDescriptorIds,
           p.EducationOrganizationId AS ParentLEAId, p.NameOfInstitution AS ParentDistrict,
           COALESCE(p.EducationOrganizationId, o.EducationOrganizationId) AS LEAId,
           CASE WHEN p.EducationOrganizationId IS NOT NULL THEN p.NameOfInstitution
                ELSE o.NameOfInstitution END AS District
    FROM edorg o
    LEFT JOIN edorg p ON p.EducationOrganizationId = o.LocalEducationAgencyId
),
say AS (
    SELECT a.StaffUSI, a.EducationOrganizationId, a.StaffClassificationDescriptorId, a.BeginDate,
           a.EndDate, y.Y AS SchoolYearStart,
           (a.EndDate IS NOT NULL
            AND year(a.EndDate) - CASE WHEN month(a.EndDate) < 7 THEN 1 ELSE 0 END = y.Y) AS ExitsThisYear,
           (year(a.BeginDate) - CASE WHEN month(a.BeginDate) < 7 THEN 1 ELSE 0 END = y.Y) AS NewHire,
           COALESCE(((y.Y + 1) * 10000 + 701
                     - (year(s.BirthDate) * 10000 + month(s.BirthDate) * 100 + day(s.BirthDate))) // 10000 >= 56,
                    false) AS NearRetirement
    FROM (
        SELECT c.*,
               year(c.BeginDate) - CASE WHEN month(c.BeginDate) < 6 THEN 1 ELSE 0 END AS first_y,
               year(least(COALESCE(c.EndDate, params.as_of), params.as_of))
                 - CASE WHEN month(least(COALESCE(c.EndDate, params.as_of), params.as_of)) < 7 THEN 1 ELSE 0 END
                 AS last_y
        FROM cur_assignment c, params
    ) a
    JOIN years y ON y.Y >= a.first_y AND y.Y <= least(a.last_y, a.first_y + 40)
    LEFT JOIN staff s ON s.StaffUSI = a.StaffUSI
    , params
    WHERE y.Y > year(params.as_of) - 10
),
sey AS (
    SELECT e.StudentUSI, e.SchoolId, e.EntryDate, e.ExitWithdrawDate, y.Y AS SchoolYearStart,
           e.ExitWithdrawDate IS NULL AS IsOpen
    FROM (
        SELECT c.*,
               year(c.EntryDate) - CASE WHEN month(c.EntryDate) < 7 THEN 1 ELSE 0 END AS first_y,
               year(COALESCE(c.ExitWithdrawDate, params.as_of))
                 - CASE WHEN month(COALESCE(c.ExitWithdrawDate, params.as_of)) < 7 THEN 1 ELSE 0 END AS last_y
        FROM cur_enrollment c, params
    ) e
    JOIN years y ON y.Y >= e.first_y AND y.Y <= least(e.last_y, e.first_y + 12)
    , params
    WHERE y.Y > year(params.as_of) - 10
),
pm AS (
    SELECT p.EducationOrganizationId, p.RequisitionNumber, m.MonthNumber,
           monthname(make_date(2000, ((m.MonthNumber + 6) % 12) + 1, 1)) AS Session,
           year(p.DatePosted) - CASE WHEN month(p.DatePosted) < 8 THEN 1 ELSE 0 END AS SchoolYearStart,
           p.DatePostingRemoved IS NULL AS IsOpen
    FROM (
        SELECT c.*,
               COALESCE((month(c.DatePosted) + 4) % 12 + 1, 0) AS p0,
               CASE WHEN c.DatePostingRemoved IS NULL THEN 12
                    ELSE (month(c.DatePostingRemoved) + 4) % 12 + 1 END AS hi
        FROM cur_position c
    ) p
    JOIN (SELECT range::INTEGER AS MonthNumber FROM range(1, 13)) m
      ON m.MonthNumber >= greatest(p.p0, 1) AND m.MonthNumber <= p.hi
),
say_org AS (
    SELECT s.*, o.Campus, o.District, o.LEAId, o.OrganizationKind
    FROM say s LEFT JOIN org o ON o.EducationOrganizationId = s.EducationOrganizationId
),
ret AS (
    SELECT r.*,
           CASE
             WHEN NOT r.ExitsThisYear
                  OR EXISTS (SELECT 1 FROM say_org n WHERE n.StaffUSI = r.StaffUSI
                             AND n.SchoolYearStart = r.SchoolYearStart + 1 AND n.Campus = r.Campus)
               THEN 'RetainedDistrictAndSchool'
             WHEN EXISTS (SELECT 1 FROM say_org n WHERE n.StaffUSI = r.StaffUSI
                          AND n.SchoolYearStart = r.SchoolYearStart + 1 AND n.District = r.District)
               THEN 'RetainedDistrictNotSchool'
             WHEN r.District IS NOT NULL
                  AND EXISTS (SELECT 1 FROM say_org n WHERE n.StaffUSI = r.StaffUSI
                              AND n.SchoolYearStart = r.SchoolYearStart + 1 AND n.District IS NOT NULL)
               THEN 'NoLongerInDistrict'
             WHEN NOT EXISTS (SELECT 1 FROM say_org n WHERE n.StaffUSI = r.StaffUSI
                              AND n.SchoolYearStart = r.SchoolYearStart + 1 AND n.District IS NOT NULL)
               THEN 'NoLongerInCounty'
             ELSE 'ERROR'
           END AS RetentionStatus
    FROM say_org r
)
