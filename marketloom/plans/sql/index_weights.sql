WITH d AS (SELECT CAST(last_day(x) AS DATE) AS as_of FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(x)),
mem AS (SELECT as_of, index_name, symbol FROM d JOIN index_members m ON m.effective_from <= d.as_of AND (m.effective_to IS NULL OR d.as_of < m.effective_to)
  QUALIFY row_number() OVER (PARTITION BY as_of, index_name, symbol ORDER BY effective_from DESC, member_id DESC) = 1),
cap AS (SELECT symbol, market_cap_cr * free_float_pct / 100 AS ff_cap_cr FROM securities WHERE exchange = 'NSE' QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY security_id) = 1)
SELECT as_of, index_name, symbol, ff_cap_cr, ff_cap_cr / sum(ff_cap_cr) OVER (PARTITION BY index_name, as_of) * 100 AS share_pct
FROM mem JOIN cap USING (symbol) WHERE ff_cap_cr IS NOT NULL
