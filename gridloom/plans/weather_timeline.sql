-- Per place and hour: reanalysis, else the newest regional, else the newest global forecast.
WITH era5 AS (SELECT * FROM {reanalysis_observations}),
forecasts AS (
    SELECT source, run_time, valid_time, floor(latitude * 4 + 0.5) / 4 AS latitude, floor(longitude * 4 + 0.5) / 4 AS longitude,
           avg(temp_f) AS temp_f, avg(dewpoint_f) AS dewpoint_f, avg(wind_speed_10m_mph) AS wind_speed_10m_mph, avg(cloud_cover_percent) AS cloud_cover_percent
    FROM {forecast_observations} GROUP BY ALL
),
candidates AS (
    SELECT valid_time, latitude, longitude, 'era5' AS source, NULL AS run_time, temp_f, dewpoint_f, wind_speed_10m_mph, cloud_cover_percent FROM era5
    UNION ALL
    SELECT valid_time, latitude, longitude, source, run_time, temp_f, dewpoint_f, wind_speed_10m_mph, cloud_cover_percent
    FROM forecasts SEMI JOIN era5 USING (latitude, longitude)
)
SELECT * FROM candidates WHERE coalesce(temp_f, dewpoint_f, wind_speed_10m_mph, cloud_cover_percent) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY valid_time, latitude, longitude
                           ORDER BY CASE source WHEN 'era5' THEN 0 WHEN 'hrrr' THEN 1 ELSE 2 END, run_time DESC) = 1
