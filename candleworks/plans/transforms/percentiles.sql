SELECT if(grouping(symbol) = 0, 'symbol', 'market') AS scope, symbol, count(*) AS n,
    quantile_cont(quote_asset_volume, 0.25) AS p25, quantile_cont(quote_asset_volume, 0.5) AS median,
    quantile_cont(quote_asset_volume, 0.75) AS p75, quantile_cont(quote_asset_volume, 0.99) AS p99
FROM {{current_candles}}
WHERE quote_asset_volume IS NOT NULL
GROUP BY ROLLUP (symbol)
HAVING n > 0
