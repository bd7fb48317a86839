WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), b AS (SELECT symbol, trade_date, volume, CAST(delivery_qty AS DOUBLE) / NULLIF(volume, 0) * 100 AS delivery_pct,
  CASE WHEN count(1) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS avg_vol_5, CASE WHEN count(1) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS avg_vol_30, CASE WHEN count(1) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) = 90 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) END AS avg_vol_90 FROM merged WHERE exchange = 'NSE' AND series = 'EQ')
SELECT symbol, trade_date, avg_vol_5, avg_vol_30, avg_vol_90, volume > 2 * avg_vol_30 AS spike, delivery_pct, CASE WHEN count(1) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg(delivery_pct) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS avg_delivery_pct_30 FROM b
