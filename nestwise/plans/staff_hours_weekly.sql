-- Rostered shifts and hours per staff member and week.
SELECT staff_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS shifts,
  CAST(sum(CASE shift WHEN 'morning' THEN 5 WHEN 'afternoon' THEN 5 WHEN 'fullday' THEN 10 ELSE 0 END) AS BIGINT) AS hours
FROM rota_entries GROUP BY 1, 2
