-- Extent per delivery plus one overall row with a NULL delivery.
SELECT delivery, count(*) AS rows, min(valid_time) AS first_time, max(valid_time) AS last_time,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       count(DISTINCT valid_time) AS times, count(DISTINCT (latitude, longitude)) AS locations
FROM era5_instant
GROUP BY ROLLUP (delivery)
