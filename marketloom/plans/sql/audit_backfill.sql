SELECT security_id, symbol, exchange, 'legacy' AS source_name, coalesce(updated_at, TIMESTAMPTZ '2025-12-31 00:00:00+00') AS last_refresh_time,
  CAST(1 AS INTEGER) AS data_version FROM securities
