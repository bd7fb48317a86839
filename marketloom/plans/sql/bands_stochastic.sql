WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), b AS (SELECT symbol, trade_date, close, CASE WHEN count(1) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS mid, CASE WHEN count(1) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN stddev_pop(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sd,
  CASE WHEN count(1) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN min(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS lo, CASE WHEN count(1) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN max(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS hi FROM merged WHERE exchange = 'NSE'),
c AS (SELECT *, mid + 2 * sd AS upper, mid - 2 * sd AS lower, (close - lo) / NULLIF(hi - lo, 0) * 100 AS k FROM b)
SELECT symbol, trade_date, mid, upper, lower, (close - lower) / NULLIF(upper - lower, 0) AS pct_b, (upper - lower) / NULLIF(mid, 0) AS width, k,
  CASE WHEN count(k) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(k) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS d FROM c
