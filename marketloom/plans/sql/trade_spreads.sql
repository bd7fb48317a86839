WITH trades AS (
  SELECT DISTINCT tick_id, symbol, exchange, trade_ts, price, CAST(timezone('Asia/Kolkata', trade_ts) AS DATE) AS trade_date
  FROM ticks
  WHERE price > 0 AND isodow(timezone('Asia/Kolkata', trade_ts)) BETWEEN 1 AND 5
    AND CAST(timezone('Asia/Kolkata', trade_ts) AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:30:00'
), returns AS (
  SELECT *, ln(price / lag(price) OVER day) AS r FROM trades
  WINDOW day AS (PARTITION BY symbol, exchange, trade_date ORDER BY trade_ts, tick_id)
), pairs AS (
  SELECT *, lag(r) OVER (PARTITION BY symbol, exchange, trade_date ORDER BY trade_ts, tick_id) AS before FROM returns
), days AS (
  SELECT symbol, exchange, trade_date, count(*) AS trades, count(before) AS pairs, covar_pop(r, before) AS covariance
  FROM pairs GROUP BY ALL
)
SELECT symbol, exchange, trade_date, trades, pairs,
  CASE WHEN covariance < 0 THEN 2 * sqrt(-covariance) * 10000 END AS effective_bps
FROM days
