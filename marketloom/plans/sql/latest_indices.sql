SELECT symbol AS index_name, trade_date, close, prev_close FROM eod_bars WHERE series = 'INDEX'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, loaded_at DESC) = 1
