WITH found AS (SELECT status, count(*) AS row_count FROM pair_listings WHERE status IS NOT NULL GROUP BY status),
expected AS (SELECT unnest(['TRADING', 'PAUSED', 'HALTED', 'AUCTION', 'DELISTED']) AS status)
SELECT unnest(['in_set', 'equal_set']) AS check_name, status, row_count FROM found ANTI JOIN expected USING (status)
UNION ALL
SELECT unnest(['contain_set', 'equal_set']), status, 0 FROM expected ANTI JOIN found USING (status)
UNION ALL
SELECT 'most_common', status, row_count
FROM (SELECT * FROM found ORDER BY row_count DESC, status LIMIT 2)
WHERE status NOT IN ('TRADING', 'AUCTION')
