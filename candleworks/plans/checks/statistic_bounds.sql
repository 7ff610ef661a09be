WITH statistics AS (
    SELECT symbol, avg(n) AS mean, median(n) AS median, quantile_cont(n, 0.95) AS quantile,
        stddev_samp(n) AS stdev, min(n) AS min, max(n) AS max, sum(n) AS sum,
        sum(volume) FILTER (n = 0) + sum(quote_asset_volume) FILTER (n = 0) AS multicolumn_sum
    FROM (SELECT *, number_of_trades::DOUBLE AS n FROM {{current_candles}})
    GROUP BY symbol
),
bounds (check_name, low, high) AS (
    VALUES ('mean', 100, 200000), ('median', 100, 200000), ('quantile', NULL, 300000), ('stdev', 1, 100000),
        ('min', 1, NULL), ('max', NULL, 1000000), ('sum', 10000, NULL), ('multicolumn_sum', 0, 0)
)
SELECT symbol, check_name, observed
FROM (UNPIVOT statistics ON COLUMNS(* EXCLUDE (symbol)) INTO NAME check_name VALUE observed)
JOIN bounds USING (check_name)
WHERE observed < low OR observed > high
