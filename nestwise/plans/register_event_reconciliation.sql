-- Disagreements between the stored register and events, 2026-02-16 to 2026-04-10.
WITH ev AS (
  SELECT first.child_id AS child_id, first.kind AS kind, first.ts AS ts
  FROM (SELECT seq, min({'received_at': received_at, 'ts': ts, 'site_id': site_id, 'child_id': child_id, 'kind': kind}) AS first
        FROM checkin_events GROUP BY seq)),
days AS (
  SELECT child_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
    min(ts) FILTER (WHERE kind = 'in') AS first_in, max(ts) FILTER (WHERE kind = 'in') AS last_in,
    max(ts) FILTER (WHERE kind = 'out') AS last_out
  FROM ev GROUP BY 1, 2),
e AS (SELECT child_id, date, last_in AS e_in, CASE WHEN last_out >= first_in THEN last_out END AS e_out
      FROM days WHERE first_in IS NOT NULL AND date BETWEEN DATE '2026-02-16' AND DATE '2026-04-10'),
a AS (SELECT child_id, date, checked_in_at AS a_in, checked_out_at AS a_out FROM attendance
      WHERE date BETWEEN DATE '2026-02-16' AND DATE '2026-04-10'),
j AS (SELECT COALESCE(a.child_id, e.child_id) AS child_id, COALESCE(a.date, e.date) AS date,
        a.child_id IS NULL AS no_a, e.child_id IS NULL AS no_e, a_in, a_out, e_in, e_out
      FROM a FULL OUTER JOIN e ON a.child_id = e.child_id AND a.date = e.date)
SELECT child_id, date, issue FROM (
  SELECT child_id, date,
    CASE WHEN no_a THEN 'missing_in_register' WHEN no_e THEN 'missing_in_events'
         WHEN a_in IS DISTINCT FROM e_in THEN 'in_differs' WHEN a_out IS DISTINCT FROM e_out THEN 'out_differs' END AS issue
  FROM j) WHERE issue IS NOT NULL
