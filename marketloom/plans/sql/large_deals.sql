WITH t AS (SELECT DISTINCT tick_id, symbol, exchange, trade_ts, price, quantity, side, received_at FROM ticks WHERE price IS NOT NULL)
SELECT tick_id, symbol, trade_ts, price, quantity, price * quantity / 1e7 AS value_cr FROM t WHERE price * quantity / 1e7 > 10
