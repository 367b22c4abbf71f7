-- Hours held by several deliveries: codes of the first delivery against those of the last, per day.
WITH held AS (
    SELECT valid_time, delivery FROM era5_instant
    UNION SELECT valid_time, delivery FROM era5_accum
    UNION SELECT valid_time, delivery FROM era5_max
),
twice AS (
    SELECT valid_time, min(delivery) AS first_one, max(delivery) AS last_one FROM held GROUP BY valid_time HAVING count(*) > 1
),
joined AS (
    SELECT * FROM era5_instant FULL JOIN era5_accum USING (delivery, valid_time, latitude, longitude)
                               FULL JOIN era5_max USING (delivery, valid_time, latitude, longitude)
),
merged AS (
    SELECT delivery, valid_time, latitude, longitude, first_one, last_one,
           CASE WHEN (isfinite(t2m) OR isinf(t2m)) THEN t2m END AS t2m,
           CASE WHEN (isfinite(d2m) OR isinf(d2m)) THEN d2m END AS d2m,
           CASE WHEN (isfinite(u10) OR isinf(u10)) THEN u10 END AS u10,
           CASE WHEN (isfinite(v10) OR isinf(v10)) THEN v10 END AS v10,
           CASE WHEN (isfinite(u100) OR isinf(u100)) THEN u100 END AS u100,
           CASE WHEN (isfinite(v100) OR isinf(v100)) THEN v100 END AS v100,
           CASE WHEN (isfinite(tcc) OR isinf(tcc)) THEN tcc END AS tcc,
           CASE WHEN (isfinite(ssrd) OR isinf(ssrd)) THEN ssrd END AS ssrd,
           CASE WHEN (isfinite(fdir) OR isinf(fdir)) THEN fdir END AS fdir,
           CASE WHEN (isfinite(fg10) OR isinf(fg10)) THEN fg10 END AS fg10
    FROM joined JOIN twice USING (valid_time)
),
coded AS (
    SELECT delivery, valid_time, latitude, longitude, first_one, last_one, unnest([
        struct_pack(variable := 102, code := round_even((t2m - 273.15e0) * 9e0 / 5e0 + 32e0 + 115e0, 0)),
        struct_pack(variable := 104, code := round_even((d2m - 273.15e0) * 9e0 / 5e0 + 32e0 + 115e0, 0)),
        struct_pack(variable := 106, code := round_even(sqrt(u10 * u10 + v10 * v10) * 2.236936e0, 0)),
        struct_pack(variable := 107, code := trunc(round_even(atan2(u10, v10) * 180e0 / pi() + 180e0, 0) / 5e0)),
        struct_pack(variable := 119, code := round_even(tcc * 100e0, 0)),
        struct_pack(variable := 110, code := round_even(sqrt(u100 * u100 + v100 * v100) * 2.23694e0, 0)),
        struct_pack(variable := 120, code := trunc(ssrd / 18000e0)),
        struct_pack(variable := 121, code := trunc(fdir / 18000e0)),
        struct_pack(variable := 136, code := round_even(fg10 * 2.236936e0, 0))
    ], recursive := true)
    FROM merged
),
checked AS (SELECT * REPLACE (CASE WHEN code BETWEEN 0 AND 254 THEN code END AS code) FROM coded),
pairs AS (
    SELECT valid_time, a.code AS old, b.code AS new
    FROM (FROM checked WHERE delivery = first_one) a
    FULL JOIN (FROM checked WHERE delivery = last_one) b USING (valid_time, latitude, longitude, variable)
)
SELECT CAST(timezone('UTC', valid_time) AS DATE) AS day, count(DISTINCT valid_time) AS hours, count(*) AS cells,
       count(*) FILTER (WHERE old <> new) AS changed,
       count(*) FILTER (WHERE old IS NULL AND new IS NOT NULL) AS gained,
       count(*) FILTER (WHERE old IS NOT NULL AND new IS NULL) AS lost,
       CAST(max(abs(new - old)) AS INTEGER) AS max_change,
       changed + gained + lost > 0 AS rebuild
FROM pairs GROUP BY day
