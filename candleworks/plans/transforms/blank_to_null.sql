SELECT * REPLACE (
    nullif(symbol, '') AS symbol, nullif(base_asset, '') AS base_asset, nullif(quote_asset, '') AS quote_asset,
    nullif(status, '') AS status, nullif(display_name, '') AS display_name,
    nullif(contact_email, '') AS contact_email, nullif(website, '') AS website, nullif(notes, '') AS notes
)
FROM pair_listings
