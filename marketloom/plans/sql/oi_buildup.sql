WITH snap AS (
  SELECT DISTINCT *, CAST(timezone('Asia/Kolkata', quote_ts) AS DATE) AS quote_date FROM option_quotes
  QUALIFY row_number() OVER (PARTITION BY instrument_id, CAST(timezone('Asia/Kolkata', quote_ts) AS DATE) ORDER BY quote_ts DESC) = 1
), s AS (SELECT instrument_id, quote_date, open_interest - lag(open_interest) OVER w AS oi_change, ltp - lag(ltp) OVER w AS price_change
  FROM snap WINDOW w AS (PARTITION BY instrument_id ORDER BY quote_date))
SELECT *, CASE WHEN price_change > 0 AND oi_change > 0 THEN 'long_buildup' WHEN price_change < 0 AND oi_change > 0 THEN 'short_buildup'
  WHEN price_change < 0 AND oi_change < 0 THEN 'long_unwinding' WHEN price_change > 0 AND oi_change < 0 THEN 'short_covering' END AS class FROM s
