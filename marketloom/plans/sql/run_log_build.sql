WITH p AS (SELECT *, (http_status = 200 AND body IS NOT NULL) AS ok FROM landed_payloads),
g AS (SELECT run_id, count(*) AS fetches, count(*) FILTER (WHERE ok) AS ok, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS failed,
  min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
  arg_min_null(http_status, (fetched_at, payload_id)) FILTER (WHERE NOT coalesce(ok, false)) AS first_error FROM p GROUP BY run_id)
SELECT g.run_id, r.source, fetches, ok, failed,
  CASE WHEN ok = 0 AND failed = 0 THEN 'skipped' WHEN ok = 0 THEN 'failed' WHEN failed > 0 THEN 'partial' ELSE 'success' END AS status,
  g.started_at, g.ended_at, first_error
FROM g LEFT JOIN scraper_runs r USING (run_id)
