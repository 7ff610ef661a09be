SELECT listing_id, 'display_name' AS column_name FROM pair_listings WHERE regexp_full_match(display_name, ' *')
UNION ALL SELECT listing_id, 'contact_email' FROM pair_listings WHERE regexp_full_match(contact_email, ' *')
UNION ALL SELECT listing_id, 'website' FROM pair_listings WHERE website = ''
