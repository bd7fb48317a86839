SELECT symbol, trade_ts, price, tick_id FROM ticks WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_ts DESC, tick_id DESC) = 1
