WITH adj AS (
WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), a AS (SELECT DISTINCT symbol, action_type, ex_date, regexp_replace(ratio, '\s', '', 'g') AS ratio, dividend_per_share FROM corp_actions WHERE ex_date IS NOT NULL),
p AS (SELECT a.*, (SELECT arg_max(close, trade_date) FROM merged b WHERE b.exchange = 'NSE' AND b.symbol = a.symbol AND b.trade_date < a.ex_date) AS prior_close FROM a),
f AS (SELECT *, CASE
  WHEN action_type = 'SPLIT' AND regexp_full_match(ratio, '[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?') THEN CAST(split_part(ratio, ':', 2) AS DOUBLE) / NULLIF(CAST(split_part(ratio, ':', 1) AS DOUBLE), 0)
  WHEN action_type = 'BONUS' AND regexp_full_match(ratio, '[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?') THEN CAST(split_part(ratio, ':', 2) AS DOUBLE) / NULLIF(CAST(split_part(ratio, ':', 1) AS DOUBLE) + CAST(split_part(ratio, ':', 2) AS DOUBLE), 0)
  WHEN action_type = 'DIVIDEND' THEN 1 - dividend_per_share / NULLIF(prior_close, 0)
  WHEN action_type IN ('RIGHTS', 'BUYBACK') THEN 1.0 END AS factor FROM p),
bars AS (SELECT symbol, trade_date, open, high, low, close, volume FROM merged WHERE exchange = 'NSE' AND series = 'EQ')
SELECT b.symbol, b.trade_date, b.close,
  b.open * coalesce(x.pf, 1) AS adj_open, b.high * coalesce(x.pf, 1) AS adj_high,
  b.low * coalesce(x.pf, 1) AS adj_low, b.close * coalesce(x.pf, 1) AS adj_close,
  CAST(round(b.volume / coalesce(x.vf, 1)) AS BIGINT) AS adj_volume
FROM bars b
LEFT JOIN LATERAL (
  SELECT product(f.factor) AS pf,
         product(CASE WHEN f.action_type IN ('SPLIT', 'BONUS') THEN f.factor END) AS vf
  FROM f WHERE f.symbol = b.symbol AND f.ex_date > b.trade_date
) x ON TRUE
), merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), idx AS (SELECT trade_date, close FROM merged WHERE exchange = 'NSE' AND series = 'INDEX' AND symbol = 'NIFTY 50'),
around AS (
  SELECT symbol, trade_date,
    lag(trade_date, 5) OVER w AS pre_date, lag(adj_close, 5) OVER w AS pre_close,
    lead(trade_date, 5) OVER w AS post_date, lead(adj_close, 5) OVER w AS post_close
  FROM adj WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), acts AS (SELECT DISTINCT symbol, action_type, ex_date FROM corp_actions WHERE ex_date IS NOT NULL),
ev AS (
  SELECT a.symbol, a.action_type, a.ex_date, x.trade_date AS event_date, x.pre_date, x.post_date, x.pre_close, x.post_close
  FROM acts a LEFT JOIN LATERAL (
    SELECT * FROM around r WHERE r.symbol = a.symbol AND r.trade_date >= a.ex_date ORDER BY r.trade_date LIMIT 1
  ) x ON TRUE
)
SELECT ev.symbol, ev.action_type, ev.ex_date, ev.event_date, ev.pre_date, ev.post_date,
  (ev.post_close / NULLIF(ev.pre_close, 0) - 1) * 100 AS reaction_pct,
  (i2.close / NULLIF(i1.close, 0) - 1) * 100 AS index_pct,
  (ev.post_close / NULLIF(ev.pre_close, 0) - 1) * 100 - (i2.close / NULLIF(i1.close, 0) - 1) * 100 AS excess_pct
FROM ev LEFT JOIN idx i1 ON i1.trade_date = ev.pre_date LEFT JOIN idx i2 ON i2.trade_date = ev.post_date
