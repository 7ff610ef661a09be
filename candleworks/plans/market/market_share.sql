WITH ranked AS (
    SELECT symbol, sum(quote_asset_volume ORDER BY quote_asset_volume) AS quote_volume,
        row_number() OVER (ORDER BY quote_volume DESC, symbol)::INTEGER AS place,
        sum(quote_volume) OVER () AS market
    FROM {{current_candles}}
    GROUP BY symbol
    HAVING quote_volume IS NOT NULL
)
SELECT symbol, place, quote_volume,
    quote_volume / nullif(sum(quote_volume) OVER (), 0) AS share_of_top,
    quote_volume / nullif(market, 0) AS share_of_market
FROM ranked
WHERE place <= 10
