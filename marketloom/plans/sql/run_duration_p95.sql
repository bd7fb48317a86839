SELECT source, quantile_cont(epoch_ms(ended_at) - epoch_ms(started_at), 0.95) AS p95_ms, count(*) AS runs
FROM scraper_runs WHERE ended_at IS NOT NULL GROUP BY source
