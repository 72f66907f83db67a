-- One row per event number: its first-received copy and the number of copies.
SELECT seq, first.site_id AS site_id, first.child_id AS child_id, first.kind AS kind, first.ts AS ts,
  first.received_at AS first_received_at, copies
FROM (SELECT seq, min({'received_at': received_at, 'ts': ts, 'site_id': site_id, 'child_id': child_id, 'kind': kind}) AS first,
             count(*) AS copies
      FROM checkin_events GROUP BY seq)
