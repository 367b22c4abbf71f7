-- Coded global forecast rows per run from decoded messages.
WITH m AS (SELECT *, CASE WHEN isfinite(value) OR isinf(value) THEN value END AS v FROM grib_messages WHERE source = 'gfs'),
w AS (
    SELECT run_time, valid_time, latitude, longitude,
           max(CASE WHEN variable = 'TMP' AND level_type = 'heightAboveGround' AND level = 2 THEN v END) AS tmp,
           max(CASE WHEN variable = 'DPT' AND level_type = 'heightAboveGround' AND level = 2 THEN v END) AS dpt,
           max(CASE WHEN variable = 'UGRD' AND level_type = 'heightAboveGround' AND level = 10 THEN v END) AS u10,
           max(CASE WHEN variable = 'VGRD' AND level_type = 'heightAboveGround' AND level = 10 THEN v END) AS v10,
           max(CASE WHEN variable = 'UGRD' AND level_type = 'heightAboveGround' AND level = 100 THEN v END) AS u100,
           max(CASE WHEN variable = 'VGRD' AND level_type = 'heightAboveGround' AND level = 100 THEN v END) AS v100,
           max(CASE WHEN variable = 'TCDC' AND level_type = 'atmosphere' AND level = 0 AND step_type = 'instant' THEN v END) AS tcdc
    FROM m GROUP BY run_time, valid_time, latitude, longitude
),
s AS (SELECT *, CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS lon FROM w)
SELECT 'Forecast_NorthAmerica_Run' || strftime(timezone('UTC', run_time), '%Y-%m-%dT%H') || 'Z' AS product,
       run_time, valid_time, latitude, lon AS longitude,
       '+' || CASE WHEN round_even(latitude, 2) < 0 THEN printf('%06.2f', round_even(latitude, 2)) ELSE printf('%05.2f', round_even(latitude, 2)) END || CASE WHEN round_even(lon, 2) < 0 THEN printf('%07.2f', round_even(lon, 2)) ELSE printf('%06.2f', round_even(lon, 2)) END || '/' AS who_am_i,
       CASE WHEN round_even((tmp - 273.15e0) * 9e0 / 5e0 + 32e0, 0) + 115e0 BETWEEN 0 AND 254 THEN CAST(round_even((tmp - 273.15e0) * 9e0 / 5e0 + 32e0, 0) + 115e0 AS SMALLINT) END AS c102,
       CASE WHEN round_even((dpt - 273.15e0) * 9e0 / 5e0 + 32e0, 0) + 115e0 BETWEEN 0 AND 254 THEN CAST(round_even((dpt - 273.15e0) * 9e0 / 5e0 + 32e0, 0) + 115e0 AS SMALLINT) END AS c104,
       CASE WHEN round_even(sqrt(u10 * u10 + v10 * v10) * 2.23694e0, 0) BETWEEN 0 AND 254 THEN CAST(round_even(sqrt(u10 * u10 + v10 * v10) * 2.23694e0, 0) AS SMALLINT) END AS c106,
       CASE WHEN trunc(round_even(atan2(u10, v10) * 180e0 / pi() + 180e0, 0) / 5e0) BETWEEN 0 AND 254 THEN CAST(trunc(round_even(atan2(u10, v10) * 180e0 / pi() + 180e0, 0) / 5e0) AS SMALLINT) END AS c107,
       CASE WHEN trunc(tcdc) BETWEEN 0 AND 254 THEN CAST(trunc(tcdc) AS SMALLINT) END AS c119,
       CASE WHEN trunc(sqrt(u100 * u100 + v100 * v100) * 2.23694e0) BETWEEN 0 AND 254 THEN CAST(trunc(sqrt(u100 * u100 + v100 * v100) * 2.23694e0) AS SMALLINT) END AS c110,
       CAST(NULL AS SMALLINT) AS c120, CAST(NULL AS SMALLINT) AS c121
FROM s
