-- Each distinct ticker response; `entries` is null unless the response is good.
WITH parsed AS (
    SELECT *, count(*) AS copies,
        CASE WHEN http_status = 200 AND json_valid(payload) THEN payload::JSON END AS body
    FROM ticker_responses
    GROUP BY ALL
)
SELECT * EXCLUDE (body),
    CASE WHEN json_type(body) = 'ARRAY' AND len(list_filter(json_extract(body, '$[*]'), lambda e: (
        json_type(e, '$.symbol') = 'VARCHAR'
        AND regexp_full_match(e ->> '$.quoteVolume', '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
    ) IS NOT TRUE)) = 0 THEN json_extract(body, '$[*]') END AS entries
FROM parsed
