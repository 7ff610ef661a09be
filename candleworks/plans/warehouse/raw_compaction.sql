SELECT 'current' AS state, * FROM raw_ohlcv
UNION ALL
SELECT 'audit_branch', * FROM raw_ohlcv WHERE loaded_at::DATE = (SELECT min(loaded_at)::DATE FROM raw_ohlcv)
