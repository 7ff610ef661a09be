WITH leaders AS (
    SELECT symbol, event_date,
        row_number() OVER (PARTITION BY event_date ORDER BY quote_asset_volume DESC, symbol) AS place
    FROM {{current_candles}}
    WHERE ends_with(symbol, 'USDT') AND quote_asset_volume IS NOT NULL
    QUALIFY place <= 50
),
entries AS (
    SELECT symbol, event_date AS first_date FROM leaders
    QUALIFY lag(event_date) OVER (PARTITION BY symbol ORDER BY event_date) IS DISTINCT FROM event_date - 1
)
SELECT l.symbol, first_date, max(event_date) AS last_date, count(*)::INTEGER AS days,
    min(place)::INTEGER AS best_place
FROM leaders l
ASOF JOIN entries e ON l.symbol = e.symbol AND event_date >= first_date
GROUP BY l.symbol, first_date
