SELECT batch_id, coalesce(a.n, 0) AS count_a, coalesce(b.n, 0) AS count_b, abs(count_a - count_b) AS diff_count
FROM (SELECT batch_id, count(*) AS n FROM raw_ohlcv GROUP BY batch_id) a
FULL JOIN (SELECT batch_id, count(*) AS n FROM landing_ohlcv GROUP BY batch_id) b USING (batch_id)
