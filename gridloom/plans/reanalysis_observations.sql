-- Hourly reanalysis in physical units, each hour from its first delivery, with the point's place.
WITH first_one AS (
    SELECT valid_time, min(delivery) AS delivery
    FROM (SELECT valid_time, delivery FROM era5_instant
          UNION ALL SELECT valid_time, delivery FROM era5_accum
          UNION ALL SELECT valid_time, delivery FROM era5_max)
    GROUP BY valid_time
),
i AS (SELECT DISTINCT * FROM era5_instant SEMI JOIN first_one USING (valid_time, delivery)),
a AS (SELECT DISTINCT * FROM era5_accum SEMI JOIN first_one USING (valid_time, delivery)),
m AS (SELECT DISTINCT * FROM era5_max SEMI JOIN first_one USING (valid_time, delivery)),
merged AS (
    SELECT valid_time, latitude, longitude,
           CASE WHEN isfinite(t2m) THEN t2m END AS t2m, CASE WHEN isfinite(d2m) THEN d2m END AS d2m,
           CASE WHEN isfinite(u10) THEN u10 END AS u10, CASE WHEN isfinite(v10) THEN v10 END AS v10,
           CASE WHEN isfinite(u100) THEN u100 END AS u100, CASE WHEN isfinite(v100) THEN v100 END AS v100,
           CASE WHEN isfinite(tcc) THEN tcc END AS tcc, CASE WHEN isfinite(ssrd) THEN ssrd END AS ssrd,
           CASE WHEN isfinite(fdir) THEN fdir END AS fdir, CASE WHEN isfinite(fg10) THEN fg10 END AS fg10
    FROM i FULL JOIN a USING (valid_time, latitude, longitude) FULL JOIN m USING (valid_time, latitude, longitude)
),
place AS (
    SELECT latitude, longitude, location_id, trim(region) AS region, trim(country2) AS country2
    FROM grid_points WHERE grid = 'era5'
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY location_id) = 1
)
SELECT valid_time, latitude, longitude, location_id, region, country2,
       (t2m - 273.15) * 9 / 5 + 32 AS temp_f,
       (d2m - 273.15) * 9 / 5 + 32 AS dewpoint_f,
       sqrt(u10 * u10 + v10 * v10) * 2.236936 AS wind_speed_10m_mph,
       atan2(u10, v10) * 180 / pi() + 180 AS wind_direction_deg,
       sqrt(u100 * u100 + v100 * v100) * 2.23694 AS wind_speed_100m_mph,
       fg10 * 2.236936 AS gust_mph,
       100 * tcc AS cloud_cover_percent,
       ssrd / 3600 AS global_irradiance_wm2,
       fdir / 3600 AS direct_irradiance_wm2
FROM merged LEFT JOIN place USING (latitude, longitude)
