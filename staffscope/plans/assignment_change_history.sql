-- Assignment versions with the span during which each was current.
v AS (
    SELECT *, row_number() OVER w AS VersionNo, lead(LastModifiedDate) OVER w AS ValidTo,
           count(*) OVER (PARTITION BY StaffUSI, EducationOrganizationId, StaffClassificationDescriptorId, BeginDate) AS n
    FROM (SELECT DISTINCT * FROM staff_assignment)
    WINDOW w AS (PARTITION BY StaffUSI, EducationOrganizationId, StaffClassificationDescriptorId, BeginDate
                 ORDER BY LastModifiedDate, (EndDate IS NULL), EndDate NULLS FIRST, PositionTitle NULLS FIRST)
)
-- final
SELECT StaffUSI, EducationOrganizationId, StaffClassificationDescriptorId, BeginDate, VersionNo::INTEGER AS VersionNo,
       EndDate, PositionTitle, LastModifiedDate AS ValidFrom, ValidTo, VersionNo = n AS IsCurrent
FROM v
