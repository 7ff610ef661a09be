WITH sliced AS (SELECT * FROM {{current_candles}} WHERE year(event_date) = 2025),
days AS (
    SELECT event_date::VARCHAR AS label, sum(volume) AS volume, avg(close) AS close,
        sum(number_of_trades)::DOUBLE AS trades
    FROM sliced GROUP BY event_date
),
symbols AS (
    SELECT symbol, sum(quote_asset_volume ORDER BY quote_asset_volume) AS value, sum(volume ORDER BY volume) AS units
    FROM sliced GROUP BY symbol
),
by_value AS (SELECT * FROM symbols WHERE value IS NOT NULL ORDER BY value DESC, symbol LIMIT 10),
by_units AS (SELECT * FROM symbols WHERE units IS NOT NULL ORDER BY units DESC, symbol LIMIT 50)
SELECT 'volume_vs_price' AS visual, label, 'total_volume' AS metric, volume AS value FROM days
UNION ALL SELECT 'volume_vs_price', label, 'mean_close', close FROM days
UNION ALL SELECT 'trade_count_trend', label, 'total_trades', trades FROM days
UNION ALL SELECT 'market_share', symbol, 'quote_volume', value FROM by_value
UNION ALL SELECT 'market_share', symbol, 'share', value / nullif(sum(value) OVER (), 0) FROM by_value
UNION ALL SELECT 'top_tokens', symbol, 'total_volume', units FROM by_units
