-- One station per reanalysis grid point: elevation, identifiers and ASCII place text.
WITH z AS (
    SELECT latitude, longitude, max((CASE WHEN isfinite(z) OR isinf(z) THEN z END)) AS z
    FROM era5_instant GROUP BY latitude, longitude
),
p AS (
    SELECT g.*, z.z, round_even(g.latitude, 2) AS lat2, round_even(g.longitude, 2) AS lon2
    FROM grid_points g LEFT JOIN z USING (latitude, longitude)
    WHERE g.grid = 'era5'
),
f AS (
    SELECT *,
           CASE WHEN lat2 < 0 THEN printf('%06.2f', lat2) ELSE printf('%05.2f', lat2) END AS lat_s,
           CASE WHEN lon2 < 0 THEN printf('%07.2f', lon2) ELSE printf('%06.2f', lon2) END AS lon_s
    FROM p
)
SELECT location_id,
       lon_s || '_' || lat_s AS name,
       '+' || lat_s || lon_s || '/' AS who_am_i,
       latitude, longitude,
       CAST(trunc(z / 9.80665e0) AS SMALLINT) AS elevation,
       '' AS icao, 0 AS wmo,
       regexp_replace(coalesce(region, ''), '[^\x00-\x7F]', '?', 'g') AS region,
       regexp_replace(coalesce(country2, ''), '[^\x00-\x7F]', '?', 'g') AS country2
FROM f
