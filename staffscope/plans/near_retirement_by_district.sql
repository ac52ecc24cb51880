-- Staff at or above retirement age per district and year.
SELECT LEAId, SchoolYearStart, count(DISTINCT StaffUSI) AS Staff,
       count(DISTINCT CASE WHEN NearRetirement THEN StaffUSI END) AS NearRetirement,
       count(DISTINCT CASE WHEN NearRetirement THEN StaffUSI END) / count(DISTINCT StaffUSI) AS Share
FROM say_org GROUP BY LEAId, SchoolYearStart
