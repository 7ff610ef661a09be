WITH audited AS (
    SELECT * FROM raw_ohlcv WHERE loaded_at::DATE = (SELECT min(loaded_at)::DATE FROM raw_ohlcv)
    QUALIFY row_number() OVER {{newest_first}} = 1
),
latest AS (SELECT * FROM raw_ohlcv QUALIFY row_number() OVER {{newest_first}} = 1)
SELECT symbol, event_date,
    CASE WHEN a.batch_id IS NULL THEN 'added' ELSE 'restated' END AS change_kind,
    CASE WHEN a.batch_id IS NOT NULL THEN list_sum([
        a.open IS DISTINCT FROM c.open, a.high IS DISTINCT FROM c.high, a.low IS DISTINCT FROM c.low,
        a.close IS DISTINCT FROM c.close, a.volume IS DISTINCT FROM c.volume,
        a.quote_asset_volume IS DISTINCT FROM c.quote_asset_volume,
        a.number_of_trades IS DISTINCT FROM c.number_of_trades,
        a.taker_buy_base IS DISTINCT FROM c.taker_buy_base, a.taker_buy_quote IS DISTINCT FROM c.taker_buy_quote
    ]::INTEGER[])::INTEGER END AS changed_measures,
    a.close AS audit_close, c.close AS current_close, a.volume AS audit_volume, c.volume AS current_volume
FROM latest c
LEFT JOIN audited a USING (symbol, event_date)
WHERE changed_measures IS DISTINCT FROM 0
