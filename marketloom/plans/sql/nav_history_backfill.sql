WITH p AS (
  SELECT payload_id, fetched_at, body FROM landed_payloads
  WHERE entity = 'nav_file' AND http_status = 200 AND body IS NOT NULL
), lines AS (
  SELECT CAST(fetched_at AS DATE) AS file_date, trim(unnest(string_split_regex(body, '\r?\n'))) AS line FROM p
), data AS (
  SELECT file_date, string_split(line, ';') AS parts FROM lines
  WHERE line <> '' AND NOT starts_with(line, 'Scheme Code') AND contains(line, ';')
), ok AS (
  SELECT file_date FROM data
  WHERE len(parts) >= 6 AND trim(parts[1]) <> '' AND lower(trim(parts[1])) <> 'scheme code'
    AND TRY_CAST(replace(trim(parts[5]), ',', '') AS DOUBLE) IS NOT NULL
), cal AS (
  SELECT CAST(d AS DATE) AS file_date
  FROM range(TIMESTAMP '2025-12-31' - INTERVAL 364 DAY, TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d)
  WHERE dayofweek(d) BETWEEN 1 AND 5
), per_day AS (SELECT CAST(fetched_at AS DATE) AS file_date, count(*) AS payloads FROM p GROUP BY 1),
rows_per_day AS (SELECT file_date, count(*) AS nav_rows FROM ok GROUP BY 1)
SELECT c.file_date, d.payloads, coalesce(r.nav_rows, 0) AS nav_rows
FROM cal c JOIN per_day d USING (file_date) LEFT JOIN rows_per_day r USING (file_date)
