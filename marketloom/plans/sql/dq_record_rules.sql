WITH checked AS (
  SELECT 'securities' AS table_name, security_id AS row_id, [
    CASE WHEN NOT regexp_full_match(symbol, '[A-Z][A-Z0-9&-]{0,19}') THEN 'symbol' END,
    CASE WHEN NOT regexp_full_match(isin, '[A-Za-z0-9]{12}') THEN 'isin' END,
    CASE WHEN face_value < 1 OR face_value > 1000 THEN 'face_value' END,
    CASE WHEN market_cap_cr < 0 THEN 'market_cap_cr' END,
    CASE WHEN listing_date <= DATE '1990-01-01' OR listing_date > DATE '2025-12-31' THEN 'listing_date' END
  ] AS rules FROM securities
  UNION ALL
  SELECT 'quarterly_results', result_id, [
    CASE WHEN revenue_cr < 0 THEN 'revenue_cr' END,
    CASE WHEN ebitda_cr > total_income_cr THEN 'ebitda_cr' END,
    CASE WHEN pat_cr > ebitda_cr THEN 'pat_cr' END,
    CASE WHEN abs(eps_basic) > 10000 THEN 'eps_basic' END,
    CASE WHEN strftime(period_end_date, '%m-%d') NOT IN ('03-31', '06-30', '09-30', '12-31') THEN 'period_end_date' END
  ] FROM quarterly_results
  UNION ALL
  SELECT 'nav_history', nav_id, [
    CASE WHEN nav <= 0 OR nav >= 100000 THEN 'nav' END,
    CASE WHEN nav_date <= DATE '1990-01-01' OR nav_date > DATE '2025-12-31' THEN 'nav_date' END,
    CASE WHEN NOT regexp_full_match(scheme_code, '[0-9]{5,6}') THEN 'scheme_code' END
  ] FROM nav_history
  UNION ALL
  SELECT 'ownership_disclosures', disclosure_id, [
    CASE WHEN pledged_shares < 0 OR pledged_shares > promoter_shares THEN 'pledged_shares' END
  ] FROM ownership_disclosures WHERE feed = 'PATTERN'
), broken AS (
  SELECT table_name, row_id, unnest(rules) AS rule FROM checked
)
SELECT table_name, row_id, rule, CASE WHEN rule = 'pat_cr' THEN 'warning' ELSE 'error' END AS severity
FROM broken WHERE rule IS NOT NULL
