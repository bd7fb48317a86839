WITH p AS (SELECT source, coalesce(http_status, 0) AS status, fetched_at,
  time_bucket(INTERVAL 1 MINUTE, fetched_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS m FROM landed_payloads),
w AS (SELECT p.*, m - to_minutes(k) AS window_start FROM p, range(0, 5) r(k))
SELECT window_start, source, status, count(*) AS n FROM w
WHERE window_start <= fetched_at AND fetched_at < window_start + INTERVAL 5 MINUTE GROUP BY 1, 2, 3
