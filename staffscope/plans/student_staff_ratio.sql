-- Students per staff member per organization and year.
st AS (SELECT SchoolId AS org, SchoolYearStart, count(DISTINCT StudentUSI) AS n FROM sey GROUP BY ALL),
sf AS (SELECT EducationOrganizationId AS org, SchoolYearStart, count(DISTINCT StaffUSI) AS n FROM say GROUP BY ALL)
-- final
SELECT COALESCE(st.org, sf.org) AS EducationOrganizationId, COALESCE(st.SchoolYearStart, sf.SchoolYearStart) AS SchoolYearStart,
       COALESCE(st.n, 0) AS Students, COALESCE(sf.n, 0) AS Staff,
       CASE WHEN COALESCE(sf.n, 0) > 0 THEN COALESCE(st.n, 0) / sf.n END AS Ratio
FROM st FULL JOIN sf ON st.org = sf.org AND st.SchoolYearStart = sf.SchoolYearStart
