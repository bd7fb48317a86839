SELECT symbol, period_end_date, consolidated,
  arg_max_null(period, (result_date, result_id)) AS period, arg_max_null(revenue_cr, (result_date, result_id)) AS revenue_cr,
  arg_max_null(pat_cr, (result_date, result_id)) AS pat_cr, arg_max_null(eps_basic, (result_date, result_id)) AS eps_basic,
  max(result_date) AS result_date, min(result_date) AS first_result_date, CAST(count(*) AS INTEGER) AS data_version
FROM quarterly_results GROUP BY 1, 2, 3
