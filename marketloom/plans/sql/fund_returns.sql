WITH nav AS (
  SELECT * FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
), r AS (
  SELECT scheme_code, nav_date,
    (nav / lag(nav, 5) OVER w - 1) * 100 AS ret_5, (nav / lag(nav, 22) OVER w - 1) * 100 AS ret_22,
    (nav / lag(nav, 66) OVER w - 1) * 100 AS ret_66, (nav / lag(nav, 132) OVER w - 1) * 100 AS ret_132,
    (nav / lag(nav, 252) OVER w - 1) * 100 AS ret_252,
    (pow(nav / lag(nav, 756) OVER w, 252.0 / 756) - 1) * 100 AS cagr_3y, (pow(nav / lag(nav, 1260) OVER w, 252.0 / 1260) - 1) * 100 AS cagr_5y
  FROM nav WINDOW w AS (PARTITION BY scheme_code ORDER BY nav_date))
SELECT * FROM r WHERE nav_date = (SELECT max(nav_date) FROM nav)
