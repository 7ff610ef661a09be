SELECT listing_id, 'not_null' AS check_name FROM pair_listings WHERE symbol IS NULL
UNION ALL SELECT listing_id, 'is_null' FROM pair_listings WHERE status = 'TEST' AND website IS NOT NULL
UNION ALL SELECT listing_id, 'in_set' FROM pair_listings
    WHERE status NOT IN ('TRADING', 'PAUSED', 'HALTED', 'AUCTION')
UNION ALL SELECT listing_id, 'not_in_set' FROM pair_listings WHERE base_asset IN ('USDT', '')
UNION ALL SELECT listing_id, 'between' FROM pair_listings WHERE office.area_ft2 NOT BETWEEN 1 AND 50000
