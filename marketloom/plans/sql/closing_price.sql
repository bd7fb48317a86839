WITH t AS (SELECT DISTINCT tick_id, symbol, exchange, trade_ts, price, quantity, side, received_at FROM ticks WHERE price IS NOT NULL), m AS (SELECT *, CAST(timezone('Asia/Kolkata', trade_ts) AS TIME) AS tod FROM t WHERE (isodow(timezone('Asia/Kolkata', trade_ts)) BETWEEN 1 AND 5
  AND CAST(timezone('Asia/Kolkata', trade_ts) AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:30:00'))
SELECT symbol, CAST(timezone('Asia/Kolkata', trade_ts) AS DATE) AS trade_date,
  sum(CASE WHEN tod BETWEEN TIME '15:00:00' AND TIME '15:30:00' THEN price * quantity END)
    / NULLIF(sum(CASE WHEN tod BETWEEN TIME '15:00:00' AND TIME '15:30:00' THEN quantity END), 0) AS close_price,
  sum(price * quantity) / NULLIF(sum(quantity), 0) AS day_vwap,
  sum(price * quantity) AS traded_value
FROM m GROUP BY 1, 2
