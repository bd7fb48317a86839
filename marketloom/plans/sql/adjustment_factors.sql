WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), a AS (SELECT DISTINCT symbol, action_type, ex_date, regexp_replace(ratio, '\s', '', 'g') AS ratio, dividend_per_share FROM corp_actions WHERE ex_date IS NOT NULL),
p AS (SELECT a.*, (SELECT arg_max(close, trade_date) FROM merged b WHERE b.exchange = 'NSE' AND b.symbol = a.symbol AND b.trade_date < a.ex_date) AS prior_close FROM a),
f AS (SELECT *, CASE
  WHEN action_type = 'SPLIT' AND regexp_full_match(ratio, '[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?') THEN CAST(split_part(ratio, ':', 2) AS DOUBLE) / NULLIF(CAST(split_part(ratio, ':', 1) AS DOUBLE), 0)
  WHEN action_type = 'BONUS' AND regexp_full_match(ratio, '[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?') THEN CAST(split_part(ratio, ':', 2) AS DOUBLE) / NULLIF(CAST(split_part(ratio, ':', 1) AS DOUBLE) + CAST(split_part(ratio, ':', 2) AS DOUBLE), 0)
  WHEN action_type = 'DIVIDEND' THEN 1 - dividend_per_share / NULLIF(prior_close, 0)
  WHEN action_type IN ('RIGHTS', 'BUYBACK') THEN 1.0 END AS factor FROM p)
SELECT f.symbol, f.ex_date, f.action_type, f.factor, (SELECT product(g.factor) FROM f g WHERE g.symbol = f.symbol AND g.ex_date >= f.ex_date AND g.factor IS NOT NULL) AS cum_factor FROM f
