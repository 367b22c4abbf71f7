-- Daily weather of every state from the hourly means over its points.
WITH inside AS (SELECT *, CAST(timezone('UTC', valid_time) AS DATE) AS day FROM {reanalysis_observations} WHERE region <> ''),
hourly AS (
    SELECT region, day, valid_time, avg(temp_f) AS temp, avg(wind_speed_100m_mph) AS wind, avg(global_irradiance_wm2) AS sun
    FROM inside GROUP BY ALL
),
places AS (SELECT region, day, count(DISTINCT (latitude, longitude)) AS points FROM inside GROUP BY ALL)
SELECT region, day, any_value(points) AS points, count(temp) AS hours, avg(temp) AS mean_f, min(temp) AS min_f, max(temp) AS max_f,
       CASE WHEN avg(temp) IS NOT NULL THEN greatest(0, 65 - avg(temp)) END AS heating_degree_days,
       CASE WHEN avg(temp) IS NOT NULL THEN greatest(0, avg(temp) - 65) END AS cooling_degree_days,
       avg(wind) AS wind_mph, sum(sun) / 1000 AS solar_kwh_m2
FROM hourly JOIN places USING (region, day) GROUP BY region, day
