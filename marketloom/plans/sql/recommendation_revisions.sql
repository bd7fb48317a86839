WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), closes AS (SELECT symbol, trade_date, close FROM merged WHERE exchange = 'NSE'),
c AS (
  SELECT call_id, symbol, upper(trim(broker_name)) AS broker,
    CASE upper(trim(rating))
      WHEN 'BUY' THEN 'BUY' WHEN 'STRONG BUY' THEN 'BUY' WHEN 'ACCUMULATE' THEN 'ACCUMULATE' WHEN 'ADD' THEN 'ACCUMULATE'
      WHEN 'HOLD' THEN 'HOLD' WHEN 'NEUTRAL' THEN 'HOLD' WHEN 'REDUCE' THEN 'REDUCE' WHEN 'SELL' THEN 'SELL' END AS rating,
    target_price, recommendation_date, published_at
  FROM broker_calls
), d AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY symbol, broker, recommendation_date, target_price ORDER BY published_at DESC, call_id DESC) = 1
), p AS (
  SELECT *, lag(target_price) OVER (PARTITION BY symbol, broker ORDER BY recommendation_date, published_at, call_id) AS prev_target FROM d
)
SELECT p.symbol, p.broker, p.recommendation_date, p.target_price, p.rating, p.prev_target,
  (p.target_price / NULLIF(p.prev_target, 0) - 1) * 100 AS target_change_pct,
  (p.target_price / NULLIF(x.close, 0) - 1) * 100 AS upside_pct
FROM p
LEFT JOIN LATERAL (
  SELECT close FROM closes WHERE closes.symbol = p.symbol AND closes.trade_date <= p.recommendation_date
  ORDER BY trade_date DESC LIMIT 1
) x ON TRUE
