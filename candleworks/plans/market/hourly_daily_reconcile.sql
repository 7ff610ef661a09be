WITH feed AS (
    SELECT symbol, open_time::DATE AS event_date, count(*) AS hours, sum(number_of_trades)::BIGINT AS feed_trades
    FROM {{latest_updates}}
    WHERE symbol IS NOT NULL AND open_time IS NOT NULL
    GROUP BY ALL
)
SELECT feed.*, number_of_trades AS daily_trades,
    CASE
        WHEN daily_trades IS NULL THEN 'no_daily'
        WHEN hours <> 24 OR feed_trades IS NULL THEN 'incomplete'
        WHEN 100 * abs(feed_trades - daily_trades) > abs(daily_trades) THEN 'mismatch'
        ELSE 'ok'
    END AS verdict
FROM feed
LEFT JOIN {{current_candles}} USING (symbol, event_date)
