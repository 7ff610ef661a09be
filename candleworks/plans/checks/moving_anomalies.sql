WITH changes AS (
    SELECT symbol, event_date,
        ln(quote_asset_volume) - lag(ln(quote_asset_volume)) OVER (PARTITION BY symbol ORDER BY event_date)
            AS log_change
    FROM {{current_candles}}
    WHERE quote_asset_volume > 0
)
SELECT *, avg(log_change) OVER trend AS moving_mean, stddev_samp(log_change) OVER trend AS moving_stdev,
    (log_change - moving_mean) / moving_stdev AS sigma
FROM changes
WINDOW trend AS (PARTITION BY symbol ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY event_date BETWEEN DATE '2025-02-26' AND DATE '2025-03-11' AND abs(sigma) > 3
    AND count(log_change) OVER trend = 7 AND min(log_change) OVER trend < max(log_change) OVER trend
