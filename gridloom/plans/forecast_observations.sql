-- Forecasts in physical units per source, run, valid time and position, with the point's place.
WITH kept AS (
    SELECT source, run_time, valid_time, latitude, longitude, variable, level,
           CASE WHEN isfinite(value) THEN value END AS value
    FROM grib_messages
    WHERE (level_type = 'heightAboveGround' AND variable IN ('TMP', 'DPT') AND level = 2)
       OR (level_type = 'heightAboveGround' AND variable IN ('UGRD', 'VGRD')
           AND level IN (10, CASE source WHEN 'gfs' THEN 100 ELSE 80 END))
       OR (level_type = 'atmosphere' AND level = 0 AND variable = 'TCDC' AND step_type = 'instant')
       OR (source = 'hrrr' AND level = 0 AND level_type = 'surface' AND variable IN ('GUST', 'DSWRF', 'PRATE', 'CPOFP'))
       OR (source = 'hrrr' AND level = 0 AND level_type = 'atmosphere' AND variable = 'unknown')
),
wide AS (
    SELECT source, run_time, valid_time, latitude, longitude,
           max(value) FILTER (variable = 'TMP') AS t, max(value) FILTER (variable = 'DPT') AS d,
           max(value) FILTER (variable = 'UGRD' AND level = 10) AS u, max(value) FILTER (variable = 'VGRD' AND level = 10) AS v,
           max(value) FILTER (variable = 'UGRD' AND level > 10) AS uu, max(value) FILTER (variable = 'VGRD' AND level > 10) AS vv,
           max(value) FILTER (variable = 'GUST') AS gust, max(value) FILTER (variable = 'TCDC') AS cloud,
           max(value) FILTER (variable = 'DSWRF') AS sun, max(value) FILTER (variable = 'PRATE') AS rain,
           max(value) FILTER (variable = 'CPOFP') AS frozen, max(value) FILTER (variable = 'unknown') AS smoke
    FROM kept GROUP BY ALL
),
place AS (
    SELECT grid AS source, latitude, longitude, location_id, trim(region) AS region, trim(country2) AS country2
    FROM grid_points
    QUALIFY row_number() OVER (PARTITION BY grid, latitude, longitude ORDER BY location_id) = 1
)
SELECT source, run_time, valid_time, latitude,
       CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS longitude,
       location_id, region, country2,
       (t - 273.15) * 9 / 5 + 32 AS temp_f,
       (d - 273.15) * 9 / 5 + 32 AS dewpoint_f,
       sqrt(u * u + v * v) * 2.23694 AS wind_speed_10m_mph,
       atan2(u, v) * 180 / pi() + 180 AS wind_direction_deg,
       sqrt(uu * uu + vv * vv) * 2.23694 AS wind_speed_upper_mph,
       gust * 2.23694 AS gust_mph,
       cloud AS cloud_cover_percent,
       CASE WHEN sun >= 0 THEN sun END AS irradiance_wm2,
       rain * 3600 AS precipitation_mmhr,
       (frozen + 50) / 1.5 AS frozen_percent,
       smoke * 1e6 AS smoke_mgm2
FROM wide LEFT JOIN place USING (source, latitude, longitude)
