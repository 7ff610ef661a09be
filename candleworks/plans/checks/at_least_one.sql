SELECT symbol, column_name, count(*) AS row_count
FROM {{landed_measures}}
GROUP BY symbol, column_name
HAVING count(value) = 0
