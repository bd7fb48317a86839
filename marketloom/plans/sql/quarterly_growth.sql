WITH res AS (
  SELECT * FROM quarterly_results
  QUALIFY row_number() OVER (PARTITION BY symbol, period_end_date, consolidated ORDER BY result_date DESC, result_id DESC) = 1
)
SELECT r.symbol, r.period_end_date, r.consolidated,
  'FY' || CAST(CASE WHEN month(r.period_end_date) >= 4 THEN year(r.period_end_date) + 1 ELSE year(r.period_end_date) END AS VARCHAR) || '-Q' ||
    CAST(CASE WHEN month(r.period_end_date) >= 4 THEN (month(r.period_end_date) - 4) // 3 + 1 ELSE 4 END AS VARCHAR) AS label,
  r.ebitda_cr / NULLIF(r.revenue_cr, 0) * 100 AS ebitda_margin, r.pat_cr / NULLIF(r.revenue_cr, 0) * 100 AS pat_margin,
  (r.revenue_cr / NULLIF(q.revenue_cr, 0) - 1) * 100 AS rev_qoq, (r.revenue_cr / NULLIF(y.revenue_cr, 0) - 1) * 100 AS rev_yoy,
  (r.pat_cr / NULLIF(y.pat_cr, 0) - 1) * 100 AS pat_yoy
FROM res r
LEFT JOIN res q ON q.symbol = r.symbol AND q.consolidated = r.consolidated AND q.period_end_date = last_day(r.period_end_date - INTERVAL 3 MONTH)
LEFT JOIN res y ON y.symbol = r.symbol AND y.consolidated = r.consolidated AND y.period_end_date = last_day(r.period_end_date - INTERVAL 12 MONTH)
