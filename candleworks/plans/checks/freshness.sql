SELECT if(grouping(symbol) = 0, 'symbol', 'table') AS scope, symbol,
    count(recent) AS recent_rows, max(recent) AS latest_received, recent_rows > 0 AS passed
FROM (
    SELECT symbol, CASE
        WHEN is_final AND received_at BETWEEN TIMESTAMP '2025-03-10 22:30:00' AND TIMESTAMP '2025-03-11 00:30:00'
        THEN received_at
    END AS recent
    FROM hourly_updates
)
GROUP BY ROLLUP (symbol)
