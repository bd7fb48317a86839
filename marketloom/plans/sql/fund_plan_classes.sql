SELECT DISTINCT scheme_code, scheme_name, CASE
  WHEN lower(scheme_name) LIKE '%direct%' AND lower(scheme_name) LIKE '%growth%' THEN 'Direct - Growth'
  WHEN lower(scheme_name) LIKE '%direct%' AND lower(scheme_name) LIKE '%dividend%' THEN 'Direct - Dividend'
  WHEN lower(scheme_name) LIKE '%regular%' AND lower(scheme_name) LIKE '%growth%' THEN 'Regular - Growth'
  WHEN lower(scheme_name) LIKE '%regular%' AND lower(scheme_name) LIKE '%dividend%' THEN 'Regular - Dividend'
  WHEN lower(scheme_name) LIKE '%growth%' THEN 'Growth'
  WHEN lower(scheme_name) LIKE '%dividend%' OR lower(scheme_name) LIKE '%idcw%' THEN 'IDCW' END AS plan FROM nav_history
