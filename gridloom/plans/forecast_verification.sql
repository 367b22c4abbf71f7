-- Forecast minus reanalysis at the same time and the nearest quarter degree, per source, lead and quantity.
WITH messages AS (
    SELECT DISTINCT source, file_name, lead_hours, valid_time, variable, level, value,
           floor(latitude * 4 + 0.5) / 4 AS latitude,
           floor((CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END) * 4 + 0.5) / 4 AS longitude,
           latitude AS y0, longitude AS x0
    FROM grib_messages
    WHERE level_type = 'heightAboveGround' AND (isfinite(value) OR isinf(value))
      AND ((variable IN ('TMP', 'DPT') AND level = 2) OR (variable IN ('UGRD', 'VGRD') AND level = 10))
),
forecasts AS (
    SELECT source, lead_hours, valid_time, latitude, longitude,
           CASE variable WHEN 'TMP' THEN 'temperature' ELSE 'dewpoint' END AS quantity, value AS forecast
    FROM messages WHERE level = 2
    UNION ALL
    SELECT source, lead_hours, valid_time, latitude, longitude, 'wind_speed', sqrt(u.value * u.value + v.value * v.value)
    FROM (FROM messages WHERE variable = 'UGRD') u
    JOIN (FROM messages WHERE variable = 'VGRD') v USING (source, file_name, lead_hours, valid_time, latitude, longitude, y0, x0)
),
deliveries AS (SELECT valid_time, min(delivery) AS delivery FROM era5_instant GROUP BY valid_time),
era5 AS (SELECT * FROM era5_instant JOIN deliveries USING (valid_time, delivery)),
truth AS (
    SELECT valid_time, latitude, longitude, 'temperature' AS quantity, t2m AS measured FROM era5
    UNION ALL SELECT valid_time, latitude, longitude, 'dewpoint', d2m FROM era5
    UNION ALL SELECT valid_time, latitude, longitude, 'wind_speed', sqrt(u10 * u10 + v10 * v10) FROM era5
),
pairs AS (
    SELECT source, lead_hours, quantity, forecast - measured AS off
    FROM forecasts JOIN truth USING (valid_time, latitude, longitude, quantity)
    WHERE measured IS NOT NULL AND (isfinite(measured) OR isinf(measured)) AND forecast IS NOT NULL
)
SELECT source, lead_hours, quantity, count(*) AS pairs, avg(off) AS bias, avg(abs(off)) AS mae, sqrt(avg(off * off)) AS rmse
FROM pairs GROUP BY source, lead_hours, quantity
