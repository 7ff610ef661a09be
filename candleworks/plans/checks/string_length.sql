SELECT listing_id, 'name_between' AS check_name, length(display_name)::INTEGER AS text_length
FROM pair_listings WHERE length(display_name) NOT BETWEEN 3 AND 40
UNION ALL
SELECT listing_id, 'symbol_between', length(symbol)::INTEGER
FROM pair_listings WHERE length(symbol) NOT BETWEEN 5 AND 15
UNION ALL
SELECT listing_id, 'quote_equal', length(quote_asset)::INTEGER
FROM pair_listings WHERE length(quote_asset) <> 4
