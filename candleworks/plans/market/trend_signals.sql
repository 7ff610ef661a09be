WITH series AS (
    SELECT symbol, event_date, list(close) OVER (PARTITION BY symbol ORDER BY event_date) AS closes
    FROM {{current_candles}}
    WHERE close > 0
)
SELECT symbol, event_date,
    list_reduce(closes, lambda average, x: 2 / 13 * x + (1 - 2 / 13) * average) AS fast_average,
    list_reduce(closes, lambda average, x: 2 / 27 * x + (1 - 2 / 27) * average) AS slow_average,
    CASE
        WHEN fast_average > 1.001 * slow_average THEN 'up'
        WHEN fast_average < 0.999 * slow_average THEN 'down'
        ELSE 'flat'
    END AS signal
FROM series
