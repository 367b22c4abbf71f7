-- Every forecast less the mean error of earlier forecasts whose outcome was known when its run started.
WITH messages AS (
    SELECT DISTINCT source, run_time, valid_time, latitude, longitude, variable, level, value
    FROM grib_messages
    WHERE level_type = 'heightAboveGround' AND (isfinite(value) OR isinf(value))
      AND ((variable IN ('TMP', 'DPT') AND level = 2) OR (variable IN ('UGRD', 'VGRD') AND level = 10))
),
forecasts AS (
    SELECT source, run_time, valid_time, latitude, longitude,
           CASE variable WHEN 'TMP' THEN 'temperature' ELSE 'dewpoint' END AS quantity, value AS forecast
    FROM messages WHERE level = 2
    UNION ALL
    SELECT source, run_time, valid_time, latitude, longitude, 'wind_speed', sqrt(u.value * u.value + v.value * v.value)
    FROM (FROM messages WHERE variable = 'UGRD') u
    JOIN (FROM messages WHERE variable = 'VGRD') v USING (source, run_time, valid_time, latitude, longitude)
),
deliveries AS (SELECT valid_time, min(delivery) AS delivery FROM era5_instant GROUP BY valid_time),
era5 AS (SELECT * FROM era5_instant JOIN deliveries USING (valid_time, delivery)),
truth AS (
    SELECT valid_time, latitude AS y, longitude AS x, 'temperature' AS quantity, t2m AS measured FROM era5
    UNION ALL SELECT valid_time, latitude, longitude, 'dewpoint', d2m FROM era5
    UNION ALL SELECT valid_time, latitude, longitude, 'wind_speed', sqrt(u10 * u10 + v10 * v10) FROM era5
),
errors AS (
    SELECT source, f.latitude, f.longitude, quantity, valid_time - run_time AS lead, valid_time AS known_at, forecast - measured AS off
    FROM forecasts f JOIN truth t USING (valid_time, quantity)
    WHERE t.y = floor(f.latitude * 4 + 0.5) / 4
      AND t.x = floor((CASE WHEN f.longitude > 180 THEN f.longitude - 360 ELSE f.longitude END) * 4 + 0.5) / 4
      AND (isfinite(measured) OR isinf(measured))
),
learned AS (
    SELECT f.source, f.run_time, f.valid_time, f.latitude, f.longitude, f.quantity, f.forecast,
           count(e.off) AS pairs, coalesce(avg(e.off), 0) AS bias
    FROM forecasts f
    LEFT JOIN errors e
      ON e.source = f.source AND e.latitude = f.latitude AND e.longitude = f.longitude AND e.quantity = f.quantity
     AND e.lead = f.valid_time - f.run_time AND e.known_at < f.run_time
    GROUP BY ALL
)
SELECT source, run_time, valid_time, latitude, longitude, quantity, forecast, pairs, bias,
       CASE quantity WHEN 'wind_speed' THEN greatest(forecast - bias, 0) ELSE forecast - bias END AS corrected
FROM learned
