WITH snap AS (
  SELECT DISTINCT *, CAST(timezone('Asia/Kolkata', quote_ts) AS DATE) AS quote_date FROM option_quotes
  QUALIFY row_number() OVER (PARTITION BY instrument_id, CAST(timezone('Asia/Kolkata', quote_ts) AS DATE) ORDER BY quote_ts DESC) = 1
), o AS (SELECT * FROM snap WHERE strike_price IS NOT NULL),
k AS (SELECT DISTINCT underlying, expiry_date, quote_date, strike_price AS k FROM o),
p AS (SELECT k.underlying, k.expiry_date, k.quote_date, k.k,
  sum(CASE WHEN o.option_type = 'CE' THEN o.open_interest * greatest(0, k.k - o.strike_price) WHEN o.option_type = 'PE' THEN o.open_interest * greatest(0, o.strike_price - k.k) ELSE 0 END) AS payout
  FROM k JOIN o USING (underlying, expiry_date, quote_date) GROUP BY 1, 2, 3, 4)
SELECT underlying, expiry_date, quote_date, arg_min(k, (payout, k)) AS max_pain, CAST(min(payout) AS DOUBLE) AS payout FROM p GROUP BY 1, 2, 3
