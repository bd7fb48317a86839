WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), bars AS (
  SELECT symbol, trade_date, close, prev_close, high, low,
    max(high) OVER year AS top, min(low) OVER year AS bottom, count(*) OVER year = 252 AS known
  FROM merged WHERE exchange = 'NSE' AND series = 'EQ'
  WINDOW year AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
), daily AS (
  SELECT trade_date, count(*) FILTER (known AND high >= top) AS highs, count(*) FILTER (known AND low <= bottom) AS lows,
    count(*) FILTER (prev_close > 0 AND (close / prev_close - 1) * 100 >= 20) AS upper_circuit,
    count(*) FILTER (prev_close > 0 AND (close / prev_close - 1) * 100 <= -20) AS lower_circuit
  FROM bars GROUP BY trade_date
)
SELECT *, avg(highs * 100 / nullif(highs + lows, 0)) OVER (ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS high_low_index
FROM daily
