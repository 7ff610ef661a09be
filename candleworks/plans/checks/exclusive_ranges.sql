WITH linked AS (
    SELECT listing_id, symbol, valid_from, valid_to,
        lead(valid_from) OVER periods AS next_valid_from, lead(listing_id) OVER periods IS NULL AS is_last
    FROM pair_listings
    WINDOW periods AS (PARTITION BY symbol ORDER BY valid_from NULLS LAST, valid_to NULLS LAST, listing_id)
)
SELECT 'allowed' AS gaps, * EXCLUDE (is_last)
FROM linked WHERE (valid_from < valid_to AND (is_last OR valid_to <= next_valid_from)) IS NOT TRUE
UNION ALL
SELECT 'not_allowed', * EXCLUDE (is_last)
FROM linked WHERE (valid_from < valid_to AND (is_last OR valid_to = next_valid_from)) IS NOT TRUE
