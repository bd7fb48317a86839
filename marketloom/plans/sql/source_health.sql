SELECT source, max(started_at) FILTER (WHERE status = 'success') AS last_success, max(started_at) AS last_run,
  count(*) FILTER (WHERE status = 'failed' AND started_at > TIMESTAMPTZ '2025-12-31 12:00:00+00' - INTERVAL 7 DAY) AS failures_7d,
  avg((epoch_us(ended_at) - epoch_us(started_at)) / 1000.0) FILTER (WHERE started_at > TIMESTAMPTZ '2025-12-31 12:00:00+00' - INTERVAL 30 DAY AND ended_at IS NOT NULL) AS avg_duration_ms_30d
FROM scraper_runs GROUP BY source
