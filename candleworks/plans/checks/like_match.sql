SELECT listing_id, 'match' AS check_name FROM pair_listings WHERE contact_email NOT LIKE '_%@_%'
UNION ALL SELECT listing_id, 'not_match' FROM pair_listings WHERE contact_email LIKE 'noreply%'
UNION ALL SELECT listing_id, 'match_any' FROM pair_listings
    WHERE symbol NOT LIKE '%USDT' AND symbol NOT LIKE '%ZORVEK' AND symbol NOT LIKE '%QELT'
UNION ALL SELECT listing_id, 'match_all' FROM pair_listings
    WHERE website NOT LIKE 'https://%' OR website NOT LIKE '%.example%'
UNION ALL SELECT listing_id, 'match_none' FROM pair_listings WHERE notes LIKE '%REF %' OR notes LIKE 'ref-%'
