WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
)
SELECT symbol, exchange, series, trade_date, open, high, low, close, volume FROM merged
WHERE trade_date BETWEEN DATE '2025-12-31' - INTERVAL 30 DAY AND DATE '2025-12-31'
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series ORDER BY trade_date DESC) <= 500
