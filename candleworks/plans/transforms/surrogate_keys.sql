SELECT symbol, event_date, batch_id,
    md5(concat_ws('-', coalesce(symbol, null_text), coalesce(event_date::VARCHAR, null_text), batch_id))
        AS surrogate_key,
    md5(concat(symbol, '-', event_date, '-', batch_id)) AS legacy_key
FROM (SELECT *, '_dbt_utils_surrogate_key_null_' AS null_text FROM landing_ohlcv)
