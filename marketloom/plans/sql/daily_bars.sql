WITH t AS (SELECT DISTINCT tick_id, symbol, exchange, trade_ts, price, quantity, side, received_at FROM ticks WHERE price IS NOT NULL), d AS (
  SELECT symbol, CAST(timezone('Asia/Kolkata', trade_ts) AS DATE) AS trade_date,
    arg_min(price, (trade_ts, tick_id)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (trade_ts, tick_id)) AS close,
    CAST(sum(quantity) AS BIGINT) AS volume, sum(price * quantity) AS value, count(*) AS trades
  FROM t GROUP BY 1, 2)
SELECT symbol, trade_date, open, high, low, close, volume, value, value / NULLIF(volume, 0) AS vwap, trades,
  lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
FROM d
