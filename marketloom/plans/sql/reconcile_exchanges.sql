WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), n AS (SELECT symbol, trade_date, close FROM merged WHERE series = 'EQ' AND exchange = 'NSE'),
b AS (SELECT symbol, trade_date, close FROM merged WHERE series = 'EQ' AND exchange = 'BSE')
SELECT coalesce(n.symbol, b.symbol) AS symbol, coalesce(n.trade_date, b.trade_date) AS trade_date, n.close AS nse_close, b.close AS bse_close,
  CASE WHEN n.close IS NULL OR n.close = 0 THEN b.close ELSE n.close END AS close,
  abs(n.close - b.close) / NULLIF(b.close, 0) * 100 AS gap_pct,
  coalesce(abs(n.close - b.close) / NULLIF(b.close, 0) * 100 > 0.5, false) AS flagged
FROM n FULL OUTER JOIN b ON n.symbol = b.symbol AND n.trade_date = b.trade_date
