WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), b AS (SELECT * FROM merged WHERE exchange = 'NSE' AND trade_date BETWEEN DATE '2025-12-31' - INTERVAL 364 DAY AND DATE '2025-12-31')
SELECT symbol, max(high) AS high_52w, arg_min(trade_date, (-high, trade_date)) AS high_date,
  min(low) AS low_52w, arg_min(trade_date, (low, trade_date)) AS low_date, arg_max(close, trade_date) AS last_close,
  (arg_max(close, trade_date) / NULLIF(max(high), 0) - 1) * 100 AS pct_from_high,
  (arg_max(close, trade_date) / NULLIF(min(low), 0) - 1) * 100 AS pct_from_low
FROM b GROUP BY symbol
