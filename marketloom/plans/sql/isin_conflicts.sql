SELECT security_id, isin, symbol, exchange FROM securities WHERE isin IN (
  SELECT isin FROM securities WHERE isin IS NOT NULL GROUP BY isin HAVING count(DISTINCT upper(trim(symbol))) > 1)
