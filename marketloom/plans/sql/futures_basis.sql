WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), snap AS (
  SELECT DISTINCT *, CAST(timezone('Asia/Kolkata', quote_ts) AS DATE) AS quote_date FROM option_quotes
  QUALIFY row_number() OVER (PARTITION BY instrument_id, CAST(timezone('Asia/Kolkata', quote_ts) AS DATE) ORDER BY quote_ts DESC) = 1
), f AS (SELECT * FROM snap WHERE strike_price IS NULL),
j AS (SELECT f.*, (SELECT arg_max(close, trade_date) FROM merged b WHERE b.exchange = 'NSE' AND b.symbol = f.underlying AND b.trade_date <= f.quote_date) AS spot FROM f)
SELECT instrument_id, quote_date, underlying, expiry_date, ltp, spot, ltp - spot AS basis,
  CASE WHEN expiry_date - quote_date > 0 THEN (ltp - spot) / spot * 365 / (expiry_date - quote_date) * 100 END AS carry_pct FROM j
