SELECT *
FROM {{landed_measures}}
WHERE CASE column_name
    WHEN 'close' THEN value <= 0 OR value >= 100000
    WHEN 'number_of_trades' THEN value < 1 OR value > 1000000
    WHEN 'quote_asset_volume' THEN value > 2000000000
END
