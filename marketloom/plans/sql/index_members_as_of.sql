WITH d AS (SELECT CAST(last_day(x) AS DATE) AS as_of FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(x))
SELECT as_of, index_name, symbol, weight_pct FROM d JOIN index_members m ON m.effective_from <= d.as_of AND (m.effective_to IS NULL OR d.as_of < m.effective_to)
QUALIFY row_number() OVER (PARTITION BY as_of, index_name, symbol ORDER BY effective_from DESC, member_id DESC) = 1
