WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
)
SELECT symbol, exchange, series, trade_date, open, high, low, close, prev_close, vwap, volume, delivery_qty, value_cr, trade_count, loaded_at
FROM merged
