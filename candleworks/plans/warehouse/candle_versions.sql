WITH deliveries AS (
    SELECT * EXCLUDE (loaded_at),
        (open, high, low, close, volume, quote_asset_volume, number_of_trades, taker_buy_base, taker_buy_quote)
            AS measures
    FROM raw_ohlcv
    QUALIFY lag(batch_id) OVER {{newest_first}} IS DISTINCT FROM batch_id
),
starts AS (
    SELECT * EXCLUDE (measures) FROM deliveries
    QUALIFY lag(measures) OVER (PARTITION BY symbol, event_date ORDER BY batch_id) IS DISTINCT FROM measures
)
SELECT symbol, event_date, (row_number() OVER candle)::INT AS version, * EXCLUDE (symbol, event_date, batch_id),
    batch_id AS from_batch_id, lead(batch_id) OVER candle AS to_batch_id
FROM starts
WINDOW candle AS (PARTITION BY symbol, event_date ORDER BY batch_id)
