WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), b AS (SELECT symbol, trade_date, lag(high) OVER w AS h, lag(low) OVER w AS l, lag(close) OVER w AS c,
  CASE WHEN count(*) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20 THEN max(high) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS swing_high,
  CASE WHEN count(*) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20 THEN min(low) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS swing_low
  FROM merged WHERE exchange = 'NSE' WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
p AS (SELECT *, (h + l + c) / 3 AS pv FROM b)
SELECT symbol, trade_date, pv AS "pivot", 2 * pv - l AS r1, 2 * pv - h AS s1, pv + (h - l) AS r2, pv - (h - l) AS s2, h + 2 * (pv - l) AS r3, l - 2 * (h - pv) AS s3,
  swing_high, swing_low, swing_high - 0.382 * (swing_high - swing_low) AS fib_382, swing_high - 0.618 * (swing_high - swing_low) AS fib_618 FROM p
