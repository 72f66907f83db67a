-- Active staff with a check expiring 2026-04-10 to 2027-04-09, per site and month.
SELECT site_id, CAST(date_trunc('month', access_ni_expiry_date) AS DATE) AS month, count(*) AS expiring
FROM staff WHERE is_active AND access_ni_expiry_date BETWEEN DATE '2026-04-10' AND DATE '2027-04-09'
GROUP BY 1, 2
