WITH c AS (SELECT symbol, upper(trim(broker_name)) AS broker, target_price, recommendation_date,
  CASE upper(trim(rating)) WHEN 'BUY' THEN 'BUY' WHEN 'STRONG BUY' THEN 'BUY' WHEN 'ACCUMULATE' THEN 'ACCUMULATE' WHEN 'ADD' THEN 'ACCUMULATE'
    WHEN 'HOLD' THEN 'HOLD' WHEN 'NEUTRAL' THEN 'HOLD' WHEN 'REDUCE' THEN 'REDUCE' WHEN 'SELL' THEN 'SELL' END AS rating
  FROM broker_calls WHERE recommendation_date <= DATE '2025-12-31'
  QUALIFY row_number() OVER (PARTITION BY symbol, upper(trim(broker_name)) ORDER BY recommendation_date DESC, published_at DESC, call_id DESC) = 1)
SELECT symbol, count(*) AS brokers, avg(target_price) AS mean_target, quantile_cont(target_price, 0.5) AS median_target, max(target_price) AS high_target,
  min(target_price) AS low_target, count(*) FILTER (WHERE rating = 'BUY') AS buy, count(*) FILTER (WHERE rating = 'ACCUMULATE') AS accumulate,
  count(*) FILTER (WHERE rating = 'HOLD') AS hold, count(*) FILTER (WHERE rating = 'REDUCE') AS reduce, count(*) FILTER (WHERE rating = 'SELL') AS sell,
  count(*) FILTER (WHERE recommendation_date >= DATE '2025-12-31' - INTERVAL 90 DAY) AS active_90d
FROM c GROUP BY symbol
