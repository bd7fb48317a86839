WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), b AS (SELECT * FROM merged WHERE exchange = 'NSE'),
e AS (SELECT symbol, max(high) AS ath, arg_min(trade_date, (-high, trade_date)) AS ath_date, min(low) AS atl,
  arg_min(trade_date, (low, trade_date)) AS atl_date, arg_max(close, trade_date) AS last_close FROM b GROUP BY symbol)
SELECT e.symbol, ath, ath_date, atl, atl_date, last_close, (last_close / NULLIF(ath, 0) - 1) * 100 AS pct_from_ath,
  (last_close / NULLIF(atl, 0) - 1) * 100 AS pct_from_atl,
  (SELECT count(*) FROM b WHERE b.symbol = e.symbol AND b.trade_date > e.ath_date) AS days_since_ath
FROM e
