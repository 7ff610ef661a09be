WITH matched AS (
    SELECT c.symbol, listing_id, status, number_of_trades
    FROM {{current_candles}} c
    LEFT JOIN pair_listings l ON l.symbol = c.symbol AND valid_from <= event_date AND event_date < valid_to
    QUALIFY row_number() OVER (PARTITION BY c.symbol, event_date ORDER BY valid_from DESC, listing_id DESC) = 1
)
SELECT symbol, listing_id, status, count(*) AS candles, sum(number_of_trades)::BIGINT AS total_trades
FROM matched
GROUP BY symbol, listing_id, status
