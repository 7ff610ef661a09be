SELECT response_id, batch_id, symbol,
    epoch_ms((c ->> 0)::BIGINT) AS open_time,
    (c ->> 1)::DOUBLE AS open, (c ->> 2)::DOUBLE AS high, (c ->> 3)::DOUBLE AS low, (c ->> 4)::DOUBLE AS close,
    (c ->> 5)::DOUBLE AS volume,
    epoch_ms((c ->> 6)::BIGINT) AS close_time,
    (c ->> 7)::DOUBLE AS quote_asset_volume, (c ->> 8)::BIGINT AS number_of_trades,
    (c ->> 9)::DOUBLE AS taker_buy_base, (c ->> 10)::DOUBLE AS taker_buy_quote,
    c ->> 11 AS "ignore"
FROM (SELECT response_id, batch_id, symbol, unnest(entries) AS c FROM {{classified_candles}} WHERE symbol IS NOT NULL)
