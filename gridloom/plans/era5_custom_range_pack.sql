-- Coded rows of 2024-03-01..2024-03-10 in the Texas box [37,-107,25,-93], no gate, named by the dates present.
WITH deliveries AS (
    SELECT valid_time, delivery FROM era5_instant
    UNION ALL SELECT valid_time, delivery FROM era5_accum
    UNION ALL SELECT valid_time, delivery FROM era5_max
),
first_delivery AS (SELECT valid_time, min(delivery) AS delivery FROM deliveries GROUP BY valid_time),
i AS (SELECT x.* FROM era5_instant x JOIN first_delivery USING (valid_time, delivery) WHERE latitude BETWEEN 25 AND 37 AND longitude BETWEEN -107 AND -93 AND timezone('UTC', valid_time) >= TIMESTAMP '2024-03-01' AND timezone('UTC', valid_time) < TIMESTAMP '2024-03-11'),
a AS (SELECT x.* FROM era5_accum x JOIN first_delivery USING (valid_time, delivery) WHERE latitude BETWEEN 25 AND 37 AND longitude BETWEEN -107 AND -93 AND timezone('UTC', valid_time) >= TIMESTAMP '2024-03-01' AND timezone('UTC', valid_time) < TIMESTAMP '2024-03-11'),
m AS (SELECT x.* FROM era5_max x JOIN first_delivery USING (valid_time, delivery) WHERE latitude BETWEEN 25 AND 37 AND longitude BETWEEN -107 AND -93 AND timezone('UTC', valid_time) >= TIMESTAMP '2024-03-01' AND timezone('UTC', valid_time) < TIMESTAMP '2024-03-11'),
joined AS (
    SELECT * FROM i FULL JOIN a USING (delivery, valid_time, latitude, longitude)
                    FULL JOIN m USING (delivery, valid_time, latitude, longitude)
),
merged AS (
    SELECT delivery, valid_time, latitude, longitude,
           (CASE WHEN isfinite(t2m) OR isinf(t2m) THEN t2m END) AS t2m, (CASE WHEN isfinite(d2m) OR isinf(d2m) THEN d2m END) AS d2m, (CASE WHEN isfinite(u10) OR isinf(u10) THEN u10 END) AS u10, (CASE WHEN isfinite(v10) OR isinf(v10) THEN v10 END) AS v10, (CASE WHEN isfinite(u100) OR isinf(u100) THEN u100 END) AS u100, (CASE WHEN isfinite(v100) OR isinf(v100) THEN v100 END) AS v100, (CASE WHEN isfinite(tcc) OR isinf(tcc) THEN tcc END) AS tcc, (CASE WHEN isfinite(hcc) OR isinf(hcc) THEN hcc END) AS hcc, (CASE WHEN isfinite(mcc) OR isinf(mcc) THEN mcc END) AS mcc, (CASE WHEN isfinite(lcc) OR isinf(lcc) THEN lcc END) AS lcc, (CASE WHEN isfinite(z) OR isinf(z) THEN z END) AS z, (CASE WHEN isfinite(ssrd) OR isinf(ssrd) THEN ssrd END) AS ssrd, (CASE WHEN isfinite(fdir) OR isinf(fdir) THEN fdir END) AS fdir, (CASE WHEN isfinite(fg10) OR isinf(fg10) THEN fg10 END) AS fg10
    FROM joined
),
live AS (
    SELECT valid_time FROM merged GROUP BY valid_time
    HAVING count(*) FILTER (WHERE t2m IS NOT NULL OR d2m IS NOT NULL OR u10 IS NOT NULL OR v10 IS NOT NULL OR u100 IS NOT NULL OR v100 IS NOT NULL OR tcc IS NOT NULL OR hcc IS NOT NULL OR mcc IS NOT NULL OR lcc IS NOT NULL OR z IS NOT NULL OR ssrd IS NOT NULL OR fdir IS NOT NULL OR fg10 IS NOT NULL) > 0
),
kept AS (SELECT * FROM merged WHERE valid_time IN (SELECT valid_time FROM live)),
rounded AS (
    SELECT 'Texas_' || (SELECT strftime(min(timezone('UTC', valid_time)), '%Y-%m-%d') FROM kept) || '_to_'
                    || (SELECT strftime(max(timezone('UTC', valid_time)), '%Y-%m-%d') FROM kept) AS product,
           valid_time, latitude, longitude,
           round_even((t2m - 273.15e0) * 9e0 / 5e0 + 32e0 + 115e0, 0) AS r102,
           round_even((d2m - 273.15e0) * 9e0 / 5e0 + 32e0 + 115e0, 0) AS r104,
           round_even(sqrt(u10 * u10 + v10 * v10) * 2.236936e0, 0) AS r106,
           trunc(round_even(atan2(u10, v10) * 180e0 / pi() + 180e0, 0) / 5e0) AS r107,
           round_even(tcc * 100e0, 0) AS r119,
           round_even(sqrt(u100 * u100 + v100 * v100) * 2.23694e0, 0) AS r110,
           trunc(ssrd / 18000e0) AS r120,
           trunc(fdir / 18000e0) AS r121,
           round_even(fg10 * 2.236936e0, 0) AS r136
    FROM kept
)
SELECT product, valid_time, latitude, longitude,
       CASE WHEN r102 BETWEEN 0 AND 254 THEN CAST(r102 AS SMALLINT) END AS c102,
       CASE WHEN r104 BETWEEN 0 AND 254 THEN CAST(r104 AS SMALLINT) END AS c104,
       CASE WHEN r106 BETWEEN 0 AND 254 THEN CAST(r106 AS SMALLINT) END AS c106,
       CASE WHEN r107 BETWEEN 0 AND 254 THEN CAST(r107 AS SMALLINT) END AS c107,
       CASE WHEN r119 BETWEEN 0 AND 254 THEN CAST(r119 AS SMALLINT) END AS c119,
       CASE WHEN r110 BETWEEN 0 AND 254 THEN CAST(r110 AS SMALLINT) END AS c110,
       CASE WHEN r120 BETWEEN 0 AND 254 THEN CAST(r120 AS SMALLINT) END AS c120,
       CASE WHEN r121 BETWEEN 0 AND 254 THEN CAST(r121 AS SMALLINT) END AS c121,
       CASE WHEN r136 BETWEEN 0 AND 254 THEN CAST(r136 AS SMALLINT) END AS c136
FROM rounded
