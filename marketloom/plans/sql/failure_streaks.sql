WITH p AS (
  SELECT source, fetched_at, payload_id, coalesce(http_status <> 200, true) AS failed,
    sum(CASE WHEN coalesce(http_status <> 200, true) THEN 0 ELSE 1 END) OVER (PARTITION BY source ORDER BY fetched_at, payload_id ROWS UNBOUNDED PRECEDING) AS grp
  FROM landed_payloads)
SELECT source, min(fetched_at) AS streak_start, max(fetched_at) AS streak_end, count(*) AS length, count(*) >= 3 AS tripped
FROM p WHERE failed GROUP BY source, grp
