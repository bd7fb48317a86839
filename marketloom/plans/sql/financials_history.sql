SELECT result_id, symbol, period_end_date, consolidated, revenue_cr, pat_cr,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY period_end_date DESC, result_date DESC, result_id DESC) AS INTEGER) AS rank
FROM quarterly_results QUALIFY rank <= 20
