SELECT * EXCLUDE (taker_buy_base, taker_buy_quote) REPLACE (number_of_trades::DOUBLE AS number_of_trades)
FROM (
    SELECT 'raw_ohlcv' AS source_relation, * FROM raw_ohlcv
    UNION ALL BY NAME
    SELECT 'hourly_updates' AS source_relation, * FROM hourly_updates
)
