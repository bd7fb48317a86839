SELECT nav_id, scheme_code, scheme_name, amc_name, nav, nav_date FROM (
  SELECT * FROM nav_history WHERE nav_id > 0 AND lower(amc_name) = 'saraswati mutual fund'
  QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date DESC, nav_id) = 1) ORDER BY nav_id LIMIT 100
