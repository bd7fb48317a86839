WITH nav AS (
  SELECT * FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
) SELECT scheme_code, nav_date, nav, scheme_name, amc_name, category, loaded_at, nav_id FROM nav
