WITH nav AS (
  SELECT * FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
), last AS (SELECT * FROM nav QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date DESC) <= 757),
r AS (SELECT scheme_code, nav_date, nav, nav / lag(nav) OVER w - 1 AS r, nav / max(nav) OVER (w ROWS UNBOUNDED PRECEDING) - 1 AS dd FROM last
  WINDOW w AS (PARTITION BY scheme_code ORDER BY nav_date)),
g AS (SELECT scheme_code, count(*) AS n, avg(r) AS m, stddev_samp(r) * sqrt(252) AS vol, sqrt(avg(pow(least(r, 0), 2)) FILTER (WHERE r IS NOT NULL)) * sqrt(252) AS downside,
  min(dd) AS mdd, arg_min(nav_date, (dd, nav_date)) AS mdd_date, -quantile_cont(r, 0.05) AS var_95 FROM r GROUP BY 1)
SELECT scheme_code, vol, (m * 252 - 0.07) / NULLIF(vol, 0) AS sharpe, downside, (m * 252 - 0.07) / NULLIF(downside, 0) AS sortino, mdd, mdd_date, var_95
FROM g WHERE n >= 757
