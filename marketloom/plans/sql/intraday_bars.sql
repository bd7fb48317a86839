WITH t AS (SELECT DISTINCT tick_id, symbol, exchange, trade_ts, price, quantity, side, received_at FROM ticks WHERE price IS NOT NULL)
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, trade_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bar_start,
  arg_min(price, (trade_ts, tick_id)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (trade_ts, tick_id)) AS close,
  CAST(sum(quantity) AS BIGINT) AS volume, sum(price * quantity) / NULLIF(sum(quantity), 0) AS vwap, count(*) AS trades
FROM t GROUP BY 1, 2
