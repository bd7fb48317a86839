WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), d AS (SELECT trade_date, sum(value_cr) AS turnover_cr FROM merged WHERE exchange = 'NSE' AND series = 'EQ' GROUP BY 1),
m AS (SELECT *, CASE WHEN count(*) OVER w = 30 THEN avg(turnover_cr) OVER w END AS mean_30 FROM d WINDOW w AS (ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT trade_date, turnover_cr, mean_30 FROM m WHERE turnover_cr < 0.5 * mean_30 OR turnover_cr > 1.5 * mean_30
