SELECT listing_id, 'greater' AS check_name FROM pair_listings WHERE valid_to <= valid_from
UNION ALL SELECT listing_id, 'equal' FROM pair_listings WHERE symbol <> base_asset || quote_asset
UNION ALL SELECT listing_id, 'in_set' FROM pair_listings
    WHERE valid_to = DATE '2099-12-31'
        AND quote_asset || '/' || status NOT IN ('USDT/TRADING', 'USDT/PAUSED', 'ZORVEK/TRADING')
