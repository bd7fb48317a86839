SELECT symbol, exchange, trade_date, loaded_at, rule FROM (
  SELECT *, unnest([CASE WHEN high < low THEN 'high_below_low' END, CASE WHEN close > high OR close < low THEN 'close_outside_range' END,
    CASE WHEN open IS NOT NULL AND (open < low OR open > high) THEN 'open_outside_range' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END, CASE WHEN volume < 0 THEN 'negative_volume' END,
    CASE WHEN delivery_qty > volume THEN 'delivery_above_volume' END]) AS rule FROM eod_bars) WHERE rule IS NOT NULL
