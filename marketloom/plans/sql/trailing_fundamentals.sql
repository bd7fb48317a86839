WITH res AS (
  SELECT * FROM quarterly_results
  QUALIFY row_number() OVER (PARTITION BY symbol, period_end_date, consolidated ORDER BY result_date DESC, result_id DESC) = 1
)
SELECT r.symbol, r.period_end_date, r.consolidated,
  CASE WHEN count(*) = 4 THEN sum(p.revenue_cr) END AS ttm_revenue_cr, CASE WHEN count(*) = 4 THEN sum(p.pat_cr) END AS ttm_pat_cr,
  CASE WHEN count(*) = 4 AND count(p.eps_basic) = 4 THEN sum(p.eps_basic) END AS ttm_eps
FROM res r JOIN res p ON p.symbol = r.symbol AND p.consolidated = r.consolidated
  AND (year(p.period_end_date) * 12 + month(p.period_end_date)) BETWEEN (year(r.period_end_date) * 12 + month(r.period_end_date)) - 9 AND (year(r.period_end_date) * 12 + month(r.period_end_date))
GROUP BY 1, 2, 3
