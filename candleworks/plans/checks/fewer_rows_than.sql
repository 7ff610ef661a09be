SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.n, 0) AS count_model, coalesce(b.n, 0) AS count_comparison,
    if(count_model = count_comparison, 1, greatest(count_model - count_comparison, 0)) AS row_count_delta
FROM (SELECT symbol, count(*) AS n FROM {{latest_versions}} GROUP BY symbol) a
FULL JOIN (SELECT symbol, count(*) AS n FROM raw_ohlcv GROUP BY symbol) b ON a.symbol IS NOT DISTINCT FROM b.symbol
