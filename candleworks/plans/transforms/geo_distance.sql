-- The angle follows from the straight chord between the two points on a unit sphere.
WITH points AS (
    SELECT listing_id, radians(seat.lat) AS a, radians(seat.lon) AS b, radians(office.lat) AS c,
        radians(office.lon) AS d
    FROM pair_listings
),
chords AS (
    SELECT listing_id, sqrt(
        (cos(a) * cos(b) - cos(c) * cos(d)) ^ 2 + (cos(a) * sin(b) - cos(c) * sin(d)) ^ 2 + (sin(a) - sin(c)) ^ 2
    ) AS chord
    FROM points
)
SELECT listing_id, 3961 * 2 * asin(if(chord > 2, 1, chord / 2)) AS miles, miles * 1.60934 AS kilometres
FROM chords
