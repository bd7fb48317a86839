WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), n AS (SELECT * FROM merged WHERE series = 'EQ' AND exchange = 'NSE'), b AS (SELECT * FROM merged WHERE series = 'EQ' AND exchange = 'BSE')
SELECT n.symbol, n.trade_date, n.close AS nse_close, b.close AS bse_close,
  (n.close - b.close) / NULLIF(b.close, 0) * 10000 AS spread_bps,
  CASE WHEN b.volume > n.volume THEN 'BSE' ELSE 'NSE' END AS lead_exchange,
  CAST(CASE WHEN n.volume IS NULL AND b.volume IS NULL THEN NULL ELSE coalesce(n.volume, 0) + coalesce(b.volume, 0) END AS BIGINT) AS combined_volume,
  (coalesce(n.vwap * n.volume, 0) + coalesce(b.vwap * b.volume, 0)) / NULLIF(if(n.vwap IS NULL, 0, coalesce(n.volume, 0)) + if(b.vwap IS NULL, 0, coalesce(b.volume, 0)), 0) AS combined_vwap
FROM n JOIN b USING (symbol, trade_date)
