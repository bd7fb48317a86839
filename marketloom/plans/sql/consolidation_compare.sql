WITH res AS (
  SELECT * FROM quarterly_results
  QUALIFY row_number() OVER (PARTITION BY symbol, period_end_date, consolidated ORDER BY result_date DESC, result_id DESC) = 1
)
SELECT s.symbol, s.period_end_date, s.revenue_cr AS sa_revenue_cr, c.revenue_cr AS cons_revenue_cr, s.pat_cr AS sa_pat_cr, c.pat_cr AS cons_pat_cr,
  (c.revenue_cr - s.revenue_cr) / NULLIF(c.revenue_cr, 0) * 100 AS subsidiary_share_pct
FROM res s JOIN res c ON s.symbol = c.symbol AND s.period_end_date = c.period_end_date AND NOT s.consolidated AND c.consolidated
