WITH nav AS (
  SELECT * FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
), r AS (SELECT scheme_code, nav_date, category, (nav / lag(nav, 252) OVER (PARTITION BY scheme_code ORDER BY nav_date) - 1) * 100 AS ret_252 FROM nav),
l AS (SELECT * FROM r WHERE nav_date = (SELECT max(nav_date) FROM nav) AND ret_252 IS NOT NULL)
SELECT scheme_code, category, ret_252, CAST(rank() OVER (PARTITION BY category ORDER BY ret_252 DESC) AS INTEGER) AS rank,
  count(*) OVER (PARTITION BY category) AS size, avg(ret_252) OVER (PARTITION BY category) AS category_mean,
  CASE WHEN count(*) OVER (PARTITION BY category) = 1 THEN 0.0 ELSE (rank() OVER (PARTITION BY category ORDER BY ret_252 DESC) - 1) / (count(*) OVER (PARTITION BY category) - 1) END AS percentile
FROM l
