-- Current staff per district whose teaching credentials expire in the current
-- school year or one of the five that follow, counted in the expiry's school year.
cur_staff AS (
    SELECT DISTINCT s.LEAId, s.StaffUSI
    FROM say_org s, params
    WHERE s.LEAId IS NOT NULL
      AND s.SchoolYearStart = year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END
),
expiring AS (
    SELECT c.StaffUSI, COALESCE(d.ShortDescription, 'None') AS CredentialType,
           year(c.ExpirationDate) - CASE WHEN month(c.ExpirationDate) < 7 THEN 1 ELSE 0 END AS SchoolYearStart
    FROM (SELECT DISTINCT * FROM staff_credential) c
    LEFT JOIN descriptor d ON d.DescriptorId = c.TeachingCredentialDescriptorId, params
    WHERE c.ExpirationDate >= as_of
)
-- final
SELECT k.LEAId, e.CredentialType, e.SchoolYearStart::INTEGER AS SchoolYearStart,
       (e.SchoolYearStart - (year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END))::INTEGER AS YearsAhead,
       count(DISTINCT k.StaffUSI) AS Staff, count(*) AS Credentials
FROM cur_staff k JOIN expiring e ON e.StaffUSI = k.StaffUSI, params
WHERE e.SchoolYearStart <= year(as_of) - CASE WHEN month(as_of) < 7 THEN 1 ELSE 0 END + 5
GROUP BY ALL
