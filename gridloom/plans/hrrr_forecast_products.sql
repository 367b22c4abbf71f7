-- Coded regional forecast rows of every 12Z run, leads 1 to 48 (region CONUS).
WITH m AS (
    SELECT *, CASE WHEN isfinite(value) OR isinf(value) THEN value END AS v FROM grib_messages
    WHERE source = 'hrrr' AND hour(timezone('UTC', run_time)) = 12 AND lead_hours BETWEEN 1 AND 48
),
w AS (
    SELECT run_time, valid_time, latitude, longitude, max(y) AS y, max(x) AS x,
           max(CASE WHEN variable = 'TMP' AND level_type = 'heightAboveGround' AND level = 2 THEN v END) AS tmp,
           max(CASE WHEN variable = 'DPT' AND level_type = 'heightAboveGround' AND level = 2 THEN v END) AS dpt,
           max(CASE WHEN variable = 'UGRD' AND level_type = 'heightAboveGround' AND level = 10 THEN v END) AS u10,
           max(CASE WHEN variable = 'VGRD' AND level_type = 'heightAboveGround' AND level = 10 THEN v END) AS v10,
           max(CASE WHEN variable = 'UGRD' AND level_type = 'heightAboveGround' AND level = 80 THEN v END) AS u80,
           max(CASE WHEN variable = 'VGRD' AND level_type = 'heightAboveGround' AND level = 80 THEN v END) AS v80,
           max(CASE WHEN variable = 'GUST' AND level_type = 'surface' AND level = 0 THEN v END) AS gust,
           max(CASE WHEN variable = 'DSWRF' AND level_type = 'surface' AND level = 0 THEN v END) AS dswrf,
           max(CASE WHEN variable = 'PRATE' AND level_type = 'surface' AND level = 0 THEN v END) AS prate,
           max(CASE WHEN variable = 'CPOFP' AND level_type = 'surface' AND level = 0 THEN v END) AS cpofp,
           max(CASE WHEN variable = 'TCDC' AND level_type = 'atmosphere' AND level = 0 THEN v END) AS tcdc,
           max(CASE WHEN variable = 'unknown' AND level_type = 'atmosphere' AND level = 0 THEN v END) AS smoke
    FROM m GROUP BY run_time, valid_time, latitude, longitude
)
SELECT strftime(timezone('UTC', run_time), '%Y-%m-%d') || 'T12Z_sfc_48_CONUS' AS product,
       run_time, valid_time, y, x, latitude,
       CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS longitude,
       CASE WHEN round_even((tmp - 273.15e0) * (9e0 / 5e0) + 32e0 + 115e0, 0) BETWEEN 0 AND 254 THEN CAST(round_even((tmp - 273.15e0) * (9e0 / 5e0) + 32e0 + 115e0, 0) AS SMALLINT) END AS c102,
       CASE WHEN round_even((dpt - 273.15e0) * (9e0 / 5e0) + 32e0 + 115e0, 0) BETWEEN 0 AND 254 THEN CAST(round_even((dpt - 273.15e0) * (9e0 / 5e0) + 32e0 + 115e0, 0) AS SMALLINT) END AS c104,
       CASE WHEN round_even(sqrt(u10 * u10 + v10 * v10) * 2.23694e0, 0) BETWEEN 0 AND 254 THEN CAST(round_even(sqrt(u10 * u10 + v10 * v10) * 2.23694e0, 0) AS SMALLINT) END AS c106,
       CASE WHEN trunc(round_even(atan2(u10, v10) * 180e0 / pi() + 180e0, 0) / 5e0) BETWEEN 0 AND 254 THEN CAST(trunc(round_even(atan2(u10, v10) * 180e0 / pi() + 180e0, 0) / 5e0) AS SMALLINT) END AS c107,
       CASE WHEN round_even(tcdc, 0) BETWEEN 0 AND 254 THEN CAST(round_even(tcdc, 0) AS SMALLINT) END AS c119,
       CASE WHEN round_even(sqrt(u80 * u80 + v80 * v80) * 2.23694e0, 0) BETWEEN 0 AND 254 THEN CAST(round_even(sqrt(u80 * u80 + v80 * v80) * 2.23694e0, 0) AS SMALLINT) END AS c112,
       CASE WHEN dswrf >= 0 THEN CASE WHEN trunc(dswrf / 5e0) BETWEEN 0 AND 254 THEN CAST(trunc(dswrf / 5e0) AS SMALLINT) END END AS c120,
       CASE WHEN round_even(gust * 2.23694e0, 0) BETWEEN 0 AND 254 THEN CAST(round_even(gust * 2.23694e0, 0) AS SMALLINT) END AS c136,
       CASE WHEN round_even(prate * 3600e0, 0) BETWEEN 0 AND 254 THEN CAST(round_even(prate * 3600e0, 0) AS SMALLINT) END AS c151,
       CASE WHEN round_even((cpofp + 50e0) / 1.5e0, 0) BETWEEN 0 AND 254 THEN CAST(round_even((cpofp + 50e0) / 1.5e0, 0) AS SMALLINT) END AS c150,
       CASE WHEN smoke IS NULL THEN NULL WHEN smoke * 1e6 <= 0 THEN CAST(0 AS SMALLINT) ELSE CASE WHEN round_even(40e0 * log10(smoke * 1e6), 0) BETWEEN 0 AND 254 THEN CAST(round_even(40e0 * log10(smoke * 1e6), 0) AS SMALLINT) END END AS c122
FROM w
