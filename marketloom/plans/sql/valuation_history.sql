WITH merged AS (
  SELECT * FROM eod_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, series, trade_date ORDER BY loaded_at DESC) = 1
), bars AS (SELECT symbol, trade_date, close FROM merged WHERE exchange = 'NSE' AND series = 'EQ'),
sh AS (
  SELECT symbol, shares_outstanding AS shares FROM securities WHERE exchange = 'NSE'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY security_id) = 1
), res AS (
  SELECT * FROM quarterly_results
  QUALIFY row_number() OVER (PARTITION BY symbol, period_end_date, consolidated ORDER BY result_date DESC, result_id DESC) = 1
), sa AS (SELECT * FROM res WHERE NOT consolidated),
ttm AS (
  SELECT r.symbol, r.period_end_date, r.result_date,
    CASE WHEN count(*) = 4 AND count(p.eps_basic) = 4 THEN sum(p.eps_basic) END AS ttm_eps
  FROM sa r JOIN sa p ON p.symbol = r.symbol
    AND (year(p.period_end_date) * 12 + month(p.period_end_date))
        BETWEEN (year(r.period_end_date) * 12 + month(r.period_end_date)) - 9 AND (year(r.period_end_date) * 12 + month(r.period_end_date))
  GROUP BY 1, 2, 3
)
SELECT b.symbol, b.trade_date, b.close * sh.shares / 1e7 AS mcap_cr, k.ttm_eps,
  CASE WHEN k.ttm_eps > 0 THEN b.close / k.ttm_eps END AS pe
FROM bars b
LEFT JOIN sh ON sh.symbol = b.symbol
LEFT JOIN LATERAL (
  SELECT t.ttm_eps FROM ttm t WHERE t.symbol = b.symbol AND t.result_date <= b.trade_date
  ORDER BY t.result_date DESC, t.period_end_date DESC LIMIT 1
) k ON TRUE
