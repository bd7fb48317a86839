WITH c AS (SELECT source, max(started_at) FILTER (WHERE status = 'success') AS last_success FROM scraper_runs GROUP BY source),
l AS (SELECT * FROM (VALUES ('nse', 24), ('bse', 48), ('moneycontrol', 24), ('screener', 168), ('amfi', 48)) v(source, limit_hours))
SELECT c.source, c.last_success, CAST(l.limit_hours AS INTEGER) AS limit_hours FROM c JOIN l USING (source)
WHERE c.last_success IS NULL OR c.last_success < TIMESTAMPTZ '2025-12-31 12:00:00+00' - to_hours(l.limit_hours)
