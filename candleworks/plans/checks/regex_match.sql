SELECT listing_id, 'match' AS check_name FROM pair_listings WHERE NOT regexp_matches(symbol, '^[A-Z0-9]+$')
UNION ALL SELECT listing_id, 'not_match' FROM pair_listings WHERE regexp_matches(notes, 'REF-[0-9]{5}', 'i')
UNION ALL SELECT listing_id, 'match_any' FROM pair_listings
    WHERE NOT regexp_matches(website, '^(https?|android-app)://')
UNION ALL SELECT listing_id, 'match_all' FROM pair_listings
    WHERE NOT regexp_matches(contact_email, '^[a-z]') OR NOT regexp_matches(contact_email, '@[a-z]+[.][a-z]+$')
UNION ALL SELECT listing_id, 'match_none' FROM pair_listings WHERE regexp_matches(display_name, '[^ -~]|[A-Z]{5}')
