WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), d AS (SELECT max(trade_date) AS d FROM merged WHERE exchange = 'NSE' AND series = 'EQ')
SELECT security_id, symbol FROM securities WHERE is_active AND exchange = 'NSE'
AND symbol NOT IN (SELECT symbol FROM merged, d WHERE exchange = 'NSE' AND trade_date = d.d)
