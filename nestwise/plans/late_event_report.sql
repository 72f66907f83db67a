-- Late arrivals per site and day of event time.
WITH ev AS (
  SELECT first.site_id AS site_id, first.ts AS ts, first.received_at AS received_at
  FROM (SELECT seq, min({'received_at': received_at, 'ts': ts, 'site_id': site_id, 'child_id': child_id, 'kind': kind}) AS first
        FROM checkin_events GROUP BY seq))
SELECT site_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
  CAST(max(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM ev GROUP BY 1, 2
