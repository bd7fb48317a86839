SELECT DISTINCT tick_id, CAST(timezone('UTC', trade_ts) AS DATE) AS trade_date,
  CASE WHEN CAST(timezone('UTC', trade_ts) AS DATE) >= DATE '2025-12-31' - INTERVAL 90 DAY THEN 'hot'
       WHEN CAST(timezone('UTC', trade_ts) AS DATE) >= DATE '2025-12-31' - INTERVAL 2 YEAR THEN 'warm' ELSE 'cold' END AS tier FROM ticks
