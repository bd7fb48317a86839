WITH nav AS (
  SELECT * FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
), b AS (SELECT scheme_code, min(nav_date) AS lo, max(nav_date) AS hi FROM nav GROUP BY 1),
d AS (SELECT scheme_code, CAST(x AS DATE) AS date FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(x)),
f AS (SELECT d.scheme_code, d.date, nav.nav AS raw FROM d LEFT JOIN nav ON nav.scheme_code = d.scheme_code AND nav.nav_date = d.date),
c AS (SELECT scheme_code, date, raw, last_value(raw IGNORE NULLS) OVER (PARTITION BY scheme_code ORDER BY date ROWS UNBOUNDED PRECEDING) AS nav FROM f)
SELECT scheme_code, date, nav, raw IS NULL AS is_carried_forward, nav - lag(nav) OVER w AS change, (nav - lag(nav) OVER w) / lag(nav) OVER w * 100 AS change_pct
FROM c WINDOW w AS (PARTITION BY scheme_code ORDER BY date)
