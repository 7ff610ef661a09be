SELECT symbol, event_date, batch_id, open, high, low, close
FROM landing_ohlcv
WHERE volume > 0 AND (low > open OR low > close OR open > high OR close > high)
