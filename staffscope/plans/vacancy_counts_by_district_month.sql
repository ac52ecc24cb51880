-- Distinct vacant positions per district, year and academic month.
SELECT o.LEAId, o.District, p.SchoolYearStart, p.MonthNumber, p.Session,
       count(DISTINCT (p.EducationOrganizationId, p.RequisitionNumber)) AS VacantPositions,
       count(DISTINCT CASE WHEN p.IsOpen THEN (p.EducationOrganizationId, p.RequisitionNumber) END) AS OpenNow
FROM pm p LEFT JOIN org o ON o.EducationOrganizationId = p.EducationOrganizationId
GROUP BY ALL
