WITH nav AS (
  SELECT * FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
), l AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date DESC) = 1)
SELECT upper(trim(amc_name)) AS amc, category, count(DISTINCT scheme_code) AS schemes FROM l GROUP BY ROLLUP (upper(trim(amc_name)), category)
