WITH snap AS (
  SELECT DISTINCT *, CAST(timezone('Asia/Kolkata', quote_ts) AS DATE) AS quote_date FROM option_quotes
  QUALIFY row_number() OVER (PARTITION BY instrument_id, CAST(timezone('Asia/Kolkata', quote_ts) AS DATE) ORDER BY quote_ts DESC) = 1
), o AS (SELECT * FROM snap WHERE strike_price IS NOT NULL),
g AS (SELECT underlying, expiry_date, quote_date, strike_price, max(ltp) FILTER (WHERE option_type = 'CE') AS ce_ltp,
  max(open_interest) FILTER (WHERE option_type = 'CE') AS ce_oi, max(ltp) FILTER (WHERE option_type = 'PE') AS pe_ltp,
  max(open_interest) FILTER (WHERE option_type = 'PE') AS pe_oi, sum(volume) FILTER (WHERE option_type = 'CE') AS cv, sum(volume) FILTER (WHERE option_type = 'PE') AS pv FROM o GROUP BY 1, 2, 3, 4)
SELECT underlying, expiry_date, quote_date, strike_price, ce_ltp, ce_oi, pe_ltp, pe_oi,
  CAST(sum(pe_oi) OVER c AS DOUBLE) / NULLIF(sum(ce_oi) OVER c, 0) AS pcr_oi, CAST(sum(pv) OVER c AS DOUBLE) / NULLIF(sum(cv) OVER c, 0) AS pcr_vol
FROM g WINDOW c AS (PARTITION BY underlying, expiry_date, quote_date)
