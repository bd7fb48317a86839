WITH nav AS (
  SELECT * FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
), r AS (SELECT scheme_code, nav_date, category, nav, lag(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS prev_nav FROM nav)
SELECT scheme_code, nav_date, prev_nav, nav, (nav / prev_nav - 1) * 100 AS change_pct FROM r
WHERE (category LIKE '%Equity%' OR category LIKE '%Hybrid%') AND abs(nav / NULLIF(prev_nav, 0) - 1) > 0.20
