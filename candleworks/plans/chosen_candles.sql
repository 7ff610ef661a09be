-- The candles of the last good response for each of a batch's top pairs.
SELECT *, open_time::DATE AS event_date
FROM {{parsed_candles}}
SEMI JOIN {{top_pairs}} USING (batch_id, symbol)
WHERE response_id IN (
    SELECT max(response_id) FROM {{classified_candles}} WHERE entries IS NOT NULL GROUP BY batch_id, symbol
)
