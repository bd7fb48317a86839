SELECT tick_id, symbol, trade_ts, price, quantity FROM ticks WHERE (isodow(timezone('Asia/Kolkata', trade_ts)) BETWEEN 1 AND 5
  AND CAST(timezone('Asia/Kolkata', trade_ts) AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:30:00')
