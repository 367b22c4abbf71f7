-- Zero-based positions of each daily product's snapshot times and (longitude, latitude) points.
WITH r AS (
    SELECT strftime(t, '%Y%m%d') || '_' || model AS product, t AS valid_time,
           coordinates[1] AS longitude, coordinates[2] AS latitude
    FROM (SELECT *, try_strptime(regexp_extract(url, '(\d{8}T\d{6})-\d{2}', 1), '%Y%m%dT%H%M%S') AS t FROM efield_rows)
    WHERE t IS NOT NULL
),
times AS (SELECT DISTINCT product, valid_time FROM r),
points AS (SELECT DISTINCT product, longitude, latitude FROM r)
SELECT product, 'time' AS axis, CAST(row_number() OVER (PARTITION BY product ORDER BY valid_time) - 1 AS INTEGER) AS position,
       valid_time, CAST(NULL AS DOUBLE) AS longitude, CAST(NULL AS DOUBLE) AS latitude
FROM times
UNION ALL
SELECT product, 'location' AS axis,
       CAST(row_number() OVER (PARTITION BY product ORDER BY longitude, latitude) - 1 AS INTEGER) AS position,
       CAST(NULL AS TIMESTAMP) AS valid_time, longitude, latitude
FROM points
