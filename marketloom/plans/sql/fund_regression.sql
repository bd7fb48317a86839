WITH nav AS (
  SELECT * FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
), merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), r AS (SELECT scheme_code, nav_date, nav / lag(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) - 1 AS r FROM nav),
b AS (SELECT trade_date AS nav_date, close / lag(close) OVER (ORDER BY trade_date) - 1 AS rb FROM merged WHERE symbol = 'NIFTY 50' AND exchange = 'NSE'),
p AS (SELECT * FROM r JOIN b USING (nav_date) WHERE r IS NOT NULL AND rb IS NOT NULL QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date DESC) <= 756),
g AS (SELECT scheme_code, count(*) AS n, covar_samp(r, rb) / NULLIF(var_samp(rb), 0) AS beta, avg(r) AS mr, avg(rb) AS mb, corr(r, rb) AS c,
  stddev_samp(r - rb) * sqrt(252) AS te, avg(r - rb) AS ma FROM p GROUP BY 1)
SELECT scheme_code, beta, (mr - beta * mb) * 252 AS alpha_ann, c * c AS r2, te AS tracking_error, ma * 252 / NULLIF(te, 0) AS info_ratio FROM g WHERE n >= 756
