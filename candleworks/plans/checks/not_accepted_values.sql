SELECT DISTINCT status AS value_field FROM pair_listings WHERE status IN ('UNKNOWN', 'TEST', 'REMOVED')
