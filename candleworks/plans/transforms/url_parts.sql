WITH urls AS (
    SELECT 'listing' AS origin, listing_id AS row_id, website AS url FROM pair_listings
    UNION ALL
    SELECT DISTINCT 'request', response_id, request_url FROM candle_responses
)
SELECT origin, row_id,
    string_split_regex(regexp_replace(url, '(android-app|https?)://', '', 'g'), '[/?]')[1] AS host,
    CASE
        WHEN contains(rest, '/') THEN string_split(rest[strpos(rest, '/') + 1:], '?')[1]
        WHEN contains(rest, '?') THEN ''
        ELSE rest
    END AS path,
    nullif(string_split(string_split(url, 'source=')[2], '&')[1], '') AS source_param,
    nullif(string_split(string_split(url, 'limit=')[2], '&')[1], '') AS limit_param
FROM (SELECT *, regexp_replace(url, 'https?://', '', 'g') AS rest FROM urls)
