WITH raw_candles AS (SELECT * FROM raw_ohlcv QUALIFY row_number() OVER {{newest_first}} = 1),
raw AS (SELECT event_date, sum(number_of_trades)::BIGINT AS raw_trades FROM raw_candles GROUP BY ALL),
landed AS (SELECT event_date, sum(number_of_trades)::BIGINT AS landing_trades FROM {{current_candles}} GROUP BY ALL)
SELECT event_date, raw_trades, landing_trades,
    abs(coalesce(raw_trades, 0) - coalesce(landing_trades, 0)) AS difference,
    difference / nullif(abs(raw_trades), 0) AS relative_difference
FROM raw
FULL JOIN landed USING (event_date)
WHERE coalesce(relative_difference > 0.01, difference <> 0)
