SELECT listing_id, 'column' AS check_name
FROM pair_listings
WHERE valid_to = DATE '2099-12-31' AND symbol IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY symbol) > 1
UNION ALL
SELECT listing_id, 'compound'
FROM pair_listings
WHERE symbol IS NOT NULL OR valid_from IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY symbol, valid_from) > 1
UNION ALL
SELECT listing_id, 'within_record'
FROM pair_listings
WHERE symbol = base_asset OR symbol = quote_asset OR base_asset = quote_asset
