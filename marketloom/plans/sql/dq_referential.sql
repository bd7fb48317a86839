SELECT holding_id, scheme_code, symbol FROM fund_holdings h WHERE symbol IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM securities s WHERE s.symbol = h.symbol)
