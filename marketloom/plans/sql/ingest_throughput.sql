SELECT time_bucket(INTERVAL 5 MINUTE, started_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, source,
  CAST(sum(records_inserted) AS BIGINT) AS records, sum(records_inserted) / 300.0 AS per_second
FROM scraper_runs GROUP BY 1, 2
