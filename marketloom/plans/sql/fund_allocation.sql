SELECT scheme_code, as_of_month, dimension, bucket, sum(weight_pct) AS weight FROM (
  SELECT scheme_code, as_of_month, 'type' AS dimension, instrument_type AS bucket, weight_pct FROM fund_holdings
  UNION ALL SELECT scheme_code, as_of_month, 'sector', sector, weight_pct FROM fund_holdings WHERE instrument_type = 'Equity')
GROUP BY ALL
