-- Per GFS run product: first and last valid time, counts and box (longitudes signed).
WITH p AS (
    SELECT 'Forecast_NorthAmerica_Run' || strftime(timezone('UTC', run_time), '%Y-%m-%dT%H') || 'Z' AS product,
           valid_time, latitude, CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS longitude
    FROM (SELECT DISTINCT run_time, valid_time, latitude, longitude FROM grib_messages WHERE source = 'gfs')
)
SELECT product, min(valid_time) AS first_time, max(valid_time) AS last_time,
       count(DISTINCT valid_time) AS times, count(DISTINCT (latitude, longitude)) AS locations,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM p GROUP BY product
