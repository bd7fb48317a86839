WITH nav AS (
  SELECT * FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
), r AS (SELECT scheme_code, (nav / lag(nav, 252) OVER (PARTITION BY scheme_code ORDER BY nav_date) - 1) * 100 AS r FROM nav)
SELECT scheme_code, count(*) AS n, avg(r) AS mean, quantile_cont(r, 0.5) AS median, min(r) AS min, max(r) AS max,
  avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) * 100 AS pct_positive FROM r WHERE r IS NOT NULL GROUP BY scheme_code
