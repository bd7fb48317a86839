SELECT run_id, source, status, started_at,
  CAST(CASE WHEN ended_at IS NULL THEN 0 ELSE floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000) END AS BIGINT) AS duration_ms
FROM scraper_runs ORDER BY started_at DESC, run_id DESC LIMIT 5
