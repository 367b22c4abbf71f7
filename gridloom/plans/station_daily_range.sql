-- Per grid point and UTC day: stored temperature range and peak 10 m wind.
-- Each valid time keeps the rows of the delivery whose name sorts first.
WITH first_delivery AS (
    SELECT valid_time, min(delivery) AS delivery FROM era5_instant GROUP BY valid_time
),
kept AS (
    SELECT i.* FROM era5_instant i JOIN first_delivery f USING (valid_time, delivery)
),
coded AS (
    SELECT latitude, longitude,
           CAST(timezone('UTC', valid_time) AS DATE) AS day,
           round_even(((CASE WHEN isfinite(t2m) OR isinf(t2m) THEN t2m END) - 273.15e0) * 9e0 / 5e0 + 32e0 + 115e0, 0) AS temp_code,
           round_even(sqrt((CASE WHEN isfinite(u10) OR isinf(u10) THEN u10 END) * (CASE WHEN isfinite(u10) OR isinf(u10) THEN u10 END)
                         + (CASE WHEN isfinite(v10) OR isinf(v10) THEN v10 END) * (CASE WHEN isfinite(v10) OR isinf(v10) THEN v10 END)) * 2.236936e0, 0) AS wind_code
    FROM kept
),
decoded AS (
    SELECT latitude, longitude, day,
           CASE WHEN temp_code BETWEEN 0 AND 254 THEN temp_code - 115e0 END AS temp_f,
           CASE WHEN wind_code BETWEEN 0 AND 254 THEN wind_code END AS wind_mph
    FROM coded
)
SELECT latitude, longitude, day,
       min(temp_f) AS t_min, max(temp_f) AS t_max, max(temp_f) - min(temp_f) AS t_range,
       max(wind_mph) AS wind_max, count(*) AS hours
FROM decoded
GROUP BY latitude, longitude, day
