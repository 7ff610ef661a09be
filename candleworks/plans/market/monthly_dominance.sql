WITH ranked AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, symbol,
        sum(quote_asset_volume ORDER BY quote_asset_volume) AS quote_volume,
        row_number() OVER (PARTITION BY month_start ORDER BY quote_volume DESC, symbol)::INTEGER AS place,
        quote_volume / nullif(sum(quote_volume) OVER (PARTITION BY month_start), 0) AS share
    FROM {{current_candles}}
    GROUP BY month_start, symbol
    HAVING quote_volume IS NOT NULL
)
SELECT r.month_start, r.symbol, r.place, r.quote_volume, r.share, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.symbol = r.symbol AND p.month_start = r.month_start - INTERVAL 1 MONTH
WHERE r.place <= 10
