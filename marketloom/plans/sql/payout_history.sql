WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), d AS (SELECT DISTINCT symbol, ex_date, dividend_per_share FROM corp_actions
  WHERE action_type = 'DIVIDEND' AND ex_date IS NOT NULL AND dividend_per_share IS NOT NULL),
p AS (SELECT d.*, (SELECT arg_max(close, trade_date) FROM merged b WHERE b.exchange = 'NSE' AND b.symbol = d.symbol AND b.trade_date < d.ex_date) AS prior_close FROM d)
SELECT symbol, ex_date, dividend_per_share, prior_close, dividend_per_share / NULLIF(prior_close, 0) * 100 AS yield_pct,
  sum(dividend_per_share) OVER (PARTITION BY symbol, year(ex_date)) AS year_total FROM p
