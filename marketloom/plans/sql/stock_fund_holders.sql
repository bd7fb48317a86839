WITH held AS (
  SELECT scheme_code, as_of_month, symbol, CAST(sum(shares_held) AS BIGINT) AS shares, sum(market_value_cr) AS value, sum(weight_pct) AS weight
  FROM fund_holdings WHERE instrument_type = 'Equity' AND symbol IS NOT NULL
  GROUP BY ALL
), months AS (
  SELECT DISTINCT scheme_code, as_of_month FROM fund_holdings
), steps AS (
  SELECT m.scheme_code, m.as_of_month,
    (SELECT max(p.as_of_month) FROM months p WHERE p.scheme_code = m.scheme_code AND p.as_of_month < m.as_of_month) AS before
  FROM months m
), moves AS (
  SELECT n.symbol, s.as_of_month, s.scheme_code, n.shares, n.value, n.weight,
    CASE WHEN s.before IS NOT NULL THEN n.shares - CASE WHEN o.symbol IS NULL THEN 0 ELSE o.shares END END AS change_shares,
    CASE WHEN s.before IS NOT NULL THEN o.symbol IS NULL END AS is_new, false AS is_exit
  FROM steps s
  JOIN held n ON n.scheme_code = s.scheme_code AND n.as_of_month = s.as_of_month
  LEFT JOIN held o ON o.scheme_code = s.scheme_code AND o.as_of_month = s.before AND o.symbol = n.symbol
  UNION ALL
  SELECT o.symbol, s.as_of_month, s.scheme_code, 0, 0, 0, -o.shares, false, true
  FROM steps s
  JOIN held o ON o.scheme_code = s.scheme_code AND o.as_of_month = s.before
  WHERE NOT EXISTS (
    SELECT 1 FROM held n WHERE n.scheme_code = s.scheme_code AND n.as_of_month = s.as_of_month AND n.symbol = o.symbol
  )
), listed AS (
  SELECT symbol, shares_outstanding FROM securities WHERE exchange = 'NSE'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY security_id) = 1
)
SELECT m.symbol, m.as_of_month, m.scheme_code, m.shares AS shares_held, m.value AS market_value_cr, m.weight AS weight_pct,
  m.shares / nullif(l.shares_outstanding, 0) * 100 AS pct_of_equity, m.change_shares, m.is_new, m.is_exit
FROM moves m LEFT JOIN listed l ON l.symbol = m.symbol
