WITH f AS (SELECT * FROM securities WHERE isin IS NOT NULL QUALIFY row_number() OVER (PARTITION BY exchange, isin ORDER BY security_id) = 1),
n AS (SELECT * FROM f WHERE exchange = 'NSE'), b AS (SELECT * FROM f WHERE exchange = 'BSE')
SELECT coalesce(n.isin, b.isin) AS isin, n.symbol AS nse_symbol, b.symbol AS bse_symbol, b.bse_code,
  coalesce(b.company_name, n.company_name) AS company_name, coalesce(b.sector, n.sector) AS sector, coalesce(b.industry, n.industry) AS industry
FROM n FULL OUTER JOIN b ON n.isin = b.isin
