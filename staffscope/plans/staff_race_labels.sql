-- One race label per staff id.
SELECT p.StaffUSI, COALESCE(r.n, 0)::INTEGER AS RaceCount,
       CASE WHEN r.n IS NULL THEN 'None' WHEN r.n > 1 THEN 'Multiple'
            ELSE COALESCE(d.CodeValue, 'None') END AS RaceEthnic
FROM (SELECT StaffUSI FROM staff UNION SELECT StaffUSI FROM staff_race) p
LEFT JOIN (SELECT StaffUSI, count(DISTINCT RaceDescriptorId) AS n, min(RaceDescriptorId) AS code
           FROM staff_race GROUP BY StaffUSI) r ON r.StaffUSI = p.StaffUSI
LEFT JOIN descriptor d ON d.DescriptorId = r.code
