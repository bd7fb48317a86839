WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), b AS (SELECT *, max(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS hi
  FROM merged WHERE exchange = 'NSE' AND series = 'EQ')
SELECT trade_date, count(*) FILTER (WHERE close > prev_close) AS advances, count(*) FILTER (WHERE close < prev_close) AS declines,
  count(*) FILTER (WHERE close = prev_close) AS unchanged,
  CAST(count(*) FILTER (WHERE close > prev_close) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE close < prev_close), 0) AS ad_ratio,
  count(*) FILTER (WHERE high >= hi) AS at_52w_high
FROM b GROUP BY trade_date
