WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), b AS (SELECT * FROM merged WHERE exchange = 'NSE' AND series = 'EQ' AND trade_date <= DATE '2025-12-31'),
d AS (SELECT max(trade_date) AS d FROM b),
day AS (SELECT symbol, volume, (close / prev_close - 1) * 100 AS change_pct FROM b, d WHERE b.trade_date = d.d),
mem AS (SELECT DISTINCT index_name, symbol FROM index_members, d WHERE effective_from <= d.d AND (effective_to IS NULL OR d.d < effective_to)),
j AS (SELECT * FROM mem JOIN day USING (symbol)),
u AS (SELECT index_name, 'gain' AS metric, symbol, change_pct AS value, -change_pct AS k FROM j
  UNION ALL SELECT index_name, 'loss', symbol, change_pct, change_pct FROM j
  UNION ALL SELECT index_name, 'volume', symbol, CAST(volume AS DOUBLE), -CAST(volume AS DOUBLE) FROM j)
SELECT index_name, metric, CAST(row_number() OVER (PARTITION BY index_name, metric ORDER BY k, symbol) AS INTEGER) AS rank, symbol, value
FROM u WHERE value IS NOT NULL QUALIFY rank <= 10
