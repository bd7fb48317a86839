WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), b AS (SELECT * FROM merged WHERE exchange = 'NSE'),
g AS (
  SELECT symbol, 'W' AS grain, CAST(date_trunc('week', trade_date) AS DATE) AS period_start, * EXCLUDE (symbol) FROM b
  UNION ALL
  SELECT symbol, 'M' AS grain, CAST(date_trunc('month', trade_date) AS DATE) AS period_start, * EXCLUDE (symbol) FROM b)
SELECT symbol, grain, period_start, arg_min_null(open, trade_date) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, trade_date) AS close, CAST(sum(volume) AS BIGINT) AS volume, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS days
FROM g GROUP BY 1, 2, 3
