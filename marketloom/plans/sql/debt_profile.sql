SELECT scheme_code, as_of_month, sum(weight_pct) AS debt_weight,
  sum(weight_pct * mod_duration) / sum(weight_pct) FILTER (WHERE mod_duration IS NOT NULL) AS w_duration,
  sum(weight_pct * ytm_pct) / sum(weight_pct) FILTER (WHERE ytm_pct IS NOT NULL) AS w_ytm,
  sum(weight_pct * (maturity_date - as_of_month) / 365.0) / sum(weight_pct) FILTER (WHERE maturity_date IS NOT NULL) AS w_maturity_years,
  coalesce(sum(weight_pct) FILTER (WHERE rating IN ('SOV', 'AAA', 'A1+')), 0) / NULLIF(sum(weight_pct), 0) * 100 AS sov_aaa_pct
FROM fund_holdings WHERE instrument_type IN ('Debt', 'Money Market') GROUP BY 1, 2
