WITH
-- include: latest
, places AS (
    SELECT id, state_province,
        coalesce(state_province <> 'Unknown' AND trim(state_province, ' ') <> '', false) AS known,
        TRY_CAST(longitude AS DOUBLE) AS east, TRY_CAST(latitude AS DOUBLE) AS north,
        '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' AS number,
        regexp_full_match(trim(longitude, ' '), number) AND abs(east) <= 180
            AND regexp_full_match(trim(latitude, ' '), number) AND abs(north) <= 90 AS usable
    FROM latest
),
usable_places AS MATERIALIZED (SELECT * FROM places WHERE usable),
nearest AS (
    SELECT a.id, b.id AS neighbor_id, b.state_province AS suggested_location,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(b.north - a.north) / 2) ^ 2
            + cos(radians(a.north)) * cos(radians(b.north)) * sin(radians(b.east - a.east) / 2) ^ 2
        ))) AS distance_km
    FROM usable_places a JOIN usable_places b ON b.north BETWEEN a.north - 0.1 AND a.north + 0.1
    WHERE NOT a.known AND b.known AND distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY round(distance_km, 6), b.id) = 1
)
SELECT id, neighbor_id, suggested_location, distance_km
FROM places LEFT JOIN nearest USING (id)
WHERE NOT known
