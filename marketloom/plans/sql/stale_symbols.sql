WITH l AS (SELECT symbol, max(result_date) AS last_result FROM quarterly_results GROUP BY symbol)
SELECT security_id, s.symbol, exchange, l.last_result FROM securities s LEFT JOIN l USING (symbol)
WHERE is_active AND (l.last_result IS NULL OR l.last_result < DATE '2025-12-31' - INTERVAL 180 DAY)
ORDER BY l.last_result ASC NULLS FIRST, security_id LIMIT 50
