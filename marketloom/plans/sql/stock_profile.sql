WITH m AS (SELECT symbol, security_id, company_name, exchange, isin FROM securities QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY security_id) = 1),
t AS (SELECT symbol, price, trade_ts FROM ticks WHERE price IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_ts DESC, tick_id DESC) = 1),
r AS (SELECT symbol, period_end_date, revenue_cr, pat_cr FROM quarterly_results QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY period_end_date DESC, result_date DESC, result_id DESC) = 1)
SELECT m.symbol, security_id, company_name, exchange, isin, t.price AS last_price, t.trade_ts AS last_trade_ts, r.period_end_date, r.revenue_cr, r.pat_cr
FROM m LEFT JOIN t USING (symbol) LEFT JOIN r USING (symbol)
