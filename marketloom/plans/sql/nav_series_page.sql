WITH nav AS (
  SELECT * FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
)
SELECT scheme_code, nav_date, nav FROM nav WHERE nav_date BETWEEN DATE '2025-12-31' - INTERVAL 365 DAY AND DATE '2025-12-31'
QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date DESC) <= 365
