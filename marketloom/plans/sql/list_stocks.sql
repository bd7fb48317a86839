SELECT security_id, symbol, company_name, sector, exchange FROM securities
WHERE is_active AND sector = 'BANKS' AND exchange = 'NSE' AND security_id > 0 ORDER BY security_id LIMIT 50
