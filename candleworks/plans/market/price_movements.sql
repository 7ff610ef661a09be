WITH used AS (SELECT symbol, event_date, close FROM {{current_candles}} WHERE close > 0 AND close <= high),
moves AS (
    SELECT today.*, today.close / yesterday.close - 1 AS daily_return
    FROM used today
    LEFT JOIN used yesterday ON yesterday.symbol = today.symbol AND yesterday.event_date = today.event_date - 1
)
SELECT symbol, event_date, daily_return,
    stddev_samp(daily_return) OVER (
        PARTITION BY symbol ORDER BY event_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
    ) AS volatility,
    max(close) OVER (PARTITION BY symbol ORDER BY event_date) AS peak_close,
    close / peak_close - 1 AS drawdown
FROM moves
