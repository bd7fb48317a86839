WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), eq AS (SELECT symbol, trade_date FROM merged WHERE exchange = 'NSE' AND series = 'EQ'),
cal AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS idx FROM (SELECT DISTINCT trade_date FROM eq)),
j AS (SELECT symbol, trade_date, idx, lag(trade_date) OVER w AS pd, lag(idx) OVER w AS pi FROM eq JOIN cal USING (trade_date) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, pd AS gap_start, trade_date AS gap_end, CAST(idx - pi - 1 AS BIGINT) AS missing_days FROM j WHERE idx - pi > 6
