-- Maximal runs of consecutive years at one organization.
yrs AS (
    SELECT StaffUSI, EducationOrganizationId, SchoolYearStart, bool_or(EndDate IS NULL) AS open_
    FROM say GROUP BY ALL
)
-- final
SELECT StaffUSI, EducationOrganizationId, min(SchoolYearStart) AS FirstYear, max(SchoolYearStart) AS LastYear,
       (max(SchoolYearStart) - min(SchoolYearStart) + 1)::INTEGER AS Years, bool_or(open_) AS Ongoing
FROM (SELECT *, SchoolYearStart - row_number() OVER (PARTITION BY StaffUSI, EducationOrganizationId
                                                     ORDER BY SchoolYearStart) AS grp FROM yrs)
GROUP BY StaffUSI, EducationOrganizationId, grp
