SELECT scheme_code, as_of_month, CAST(row_number() OVER (PARTITION BY scheme_code, as_of_month ORDER BY weight_pct DESC, holding_id) AS INTEGER) AS rank,
  holding_id, instrument_name, weight_pct FROM fund_holdings QUALIFY rank <= 10
