WITH held AS (
  SELECT as_of_month, scheme_code, symbol, sum(weight_pct) AS weight
  FROM fund_holdings WHERE instrument_type = 'Equity' AND symbol IS NOT NULL GROUP BY ALL
), sizes AS (
  SELECT as_of_month, scheme_code, count(*) AS stocks FROM held GROUP BY ALL
), pairs AS (
  SELECT a.as_of_month, a.scheme_code AS scheme_a, b.scheme_code AS scheme_b,
    count(*) AS common_stocks, sum(least(a.weight, b.weight)) AS overlap_pct
  FROM held a JOIN held b ON a.as_of_month = b.as_of_month AND a.symbol = b.symbol AND a.scheme_code < b.scheme_code
  GROUP BY ALL
)
SELECT p.as_of_month, scheme_a, scheme_b, common_stocks, overlap_pct,
  a.stocks - common_stocks AS only_a, b.stocks - common_stocks AS only_b
FROM pairs p
JOIN sizes a ON a.as_of_month = p.as_of_month AND a.scheme_code = scheme_a
JOIN sizes b ON b.as_of_month = p.as_of_month AND b.scheme_code = scheme_b
