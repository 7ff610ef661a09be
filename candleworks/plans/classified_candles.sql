-- Each distinct candle response; `entries` is null unless the response is good.
WITH parsed AS (
    SELECT *, count(*) AS copies,
        CASE WHEN http_status = 200 AND json_valid(payload) THEN payload::JSON END AS body
    FROM candle_responses
    GROUP BY ALL
),
candles AS (SELECT response_id, unnest(json_extract(body, '$[*]')) AS candle FROM parsed),
faulty AS (
    SELECT response_id
    FROM candles, range(12) AS positions (i)
    WHERE json_array_length(candle) <> 12 OR CASE
        WHEN i IN (0, 6, 8) THEN regexp_full_match(candle ->> i, '\d{1,13}') IS NOT TRUE
        WHEN i = 11 THEN json_type(candle -> i) IN ('ARRAY', 'OBJECT')
        ELSE NOT regexp_full_match(candle ->> i, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
    END
)
SELECT * EXCLUDE (body),
    CASE WHEN json_type(body) = 'ARRAY' AND response_id NOT IN (SELECT response_id FROM faulty)
        THEN json_extract(body, '$[*]') END AS entries
FROM parsed
