SELECT 'history_between' AS check_name, symbol, NULL::DATE AS event_date, count(*) AS row_count
FROM {{current_candles}}
GROUP BY symbol
HAVING count(*) NOT BETWEEN 30 AND 730
UNION ALL
SELECT 'hours_equal', symbol, open_time::DATE, count(*)
FROM hourly_updates
WHERE is_final AND symbol IS NOT NULL AND open_time IS NOT NULL
GROUP BY symbol, open_time::DATE
HAVING count(*) <> 24
