SELECT symbol, date_trunc('month', event_date)::DATE AS month_start,
    sum(taker_buy_quote) / sum(quote_asset_volume) AS taker_share
FROM {{current_candles}}
WHERE quote_asset_volume > 0
GROUP BY symbol, month_start
HAVING taker_share NOT BETWEEN 0.42 AND 0.58
