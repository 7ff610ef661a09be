WITH flagged AS (
    SELECT *,
        year(event_date) = 2024 AS "year",
        month(event_date) = 2 AS "month",
        symbol = 'ZORVEKUSDT' AS is_symbol,
        event_date BETWEEN DATE '2024-02-15' AND DATE '2024-03-15' AS "range",
        "year" AND "month" AND is_symbol AND "range" AS "all"
    FROM {{current_candles}}
)
SELECT slice_name, symbol, event_date, close, volume, quote_asset_volume, number_of_trades
FROM flagged
UNPIVOT (chosen FOR slice_name IN ("year", "month", is_symbol AS 'symbol', "range", "all"))
WHERE chosen
