WITH counts AS (
    SELECT
        count(*) FILTER (close IS NULL) AS not_null,
        count(*) FILTER (volume < 0) AS is_positive,
        count(*) FILTER (regexp_full_match(symbol, ' *')) AS not_empty_string,
        count(*) FILTER (high < low) AS expression_is_true,
        (SELECT count(symbol) FROM landing_ohlcv ANTI JOIN pair_listings USING (symbol)) AS relationships,
        (SELECT count(*) FROM (
            SELECT 1 FROM landing_ohlcv GROUP BY symbol, event_date, batch_id HAVING count(*) > 1
        )) AS unique_combination,
        abs(count(*) - (SELECT count(*) FROM raw_ohlcv)) AS equal_rowcount,
        if(max(event_date) < DATE '2025-03-11', 1, 0)::BIGINT AS recency
    FROM landing_ohlcv
)
SELECT *, failures = 0 AS passed FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE failures)
