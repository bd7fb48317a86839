WITH navs AS (
  SELECT scheme_code, nav_date, nav FROM nav_history
  QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY loaded_at DESC, nav_id DESC) = 1
), nifty AS (
  SELECT trade_date, close FROM eod_bars WHERE symbol = 'NIFTY 50' AND exchange = 'NSE'
  QUALIFY row_number() OVER (PARTITION BY series, trade_date ORDER BY loaded_at DESC) = 1
), periods AS (
  SELECT scheme_code, 'M' AS grain, CAST(date_trunc('month', nav_date) AS DATE) AS period_start, max(nav_date) AS nav_date FROM navs GROUP BY ALL
  UNION ALL
  SELECT scheme_code, 'Y', CAST(date_trunc('year', nav_date) AS DATE), max(nav_date) FROM navs GROUP BY ALL
), dated AS (
  SELECT p.*,
    (SELECT max(n.nav_date) FROM navs n WHERE n.scheme_code = p.scheme_code AND n.nav_date < p.period_start) AS before_date,
    (SELECT min(n.nav_date) FROM navs n WHERE n.scheme_code = p.scheme_code) AS first_date
  FROM periods p
), figures AS (
  SELECT d.scheme_code, d.grain, d.period_start, d.nav_date, now.nav,
    (now.nav / nullif(b.nav, 0) - 1) * 100 AS return_pct, (now.nav / nullif(f.nav, 0) - 1) * 100 AS cumulative_pct,
    ((SELECT arg_max(close, trade_date) FROM nifty WHERE trade_date <= d.nav_date)
      / nullif((SELECT arg_max(close, trade_date) FROM nifty WHERE trade_date <= d.before_date), 0) - 1) * 100 AS benchmark_pct
  FROM dated d
  JOIN navs now ON now.scheme_code = d.scheme_code AND now.nav_date = d.nav_date
  JOIN navs f ON f.scheme_code = d.scheme_code AND f.nav_date = d.first_date
  LEFT JOIN navs b ON b.scheme_code = d.scheme_code AND b.nav_date = d.before_date
)
SELECT *, return_pct - benchmark_pct AS excess_pct FROM figures
