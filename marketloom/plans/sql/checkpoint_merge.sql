SELECT source, max(started_at) AS last_run_at, max(started_at) FILTER (WHERE status = 'success') AS last_success_at
FROM scraper_runs GROUP BY source
