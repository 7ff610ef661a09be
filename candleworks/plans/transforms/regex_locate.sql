WITH pieces AS (
    SELECT listing_id, notes,
        string_split_regex(notes, 'REF-[0-9]{3,}') AS around,
        string_split_regex(notes[10:], '(?i)REF-[0-9]{3,}') AS around_later,
        regexp_extract(notes[10:], '(?i)REF-[0-9]{3,}') AS first_later
    FROM pair_listings
)
SELECT listing_id,
    CASE WHEN len(around) > 1 THEN 1 + length(around[1]) WHEN notes IS NOT NULL THEN 0 END::INTEGER AS first_at,
    CASE
        WHEN len(around_later) > 2 THEN 10 + length(around_later[1] || first_later || around_later[2])
        WHEN notes IS NOT NULL THEN 0
    END::INTEGER AS second_at
FROM pieces
