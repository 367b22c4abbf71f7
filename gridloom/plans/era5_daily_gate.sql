-- Per UTC day: cells, cells missing any raw value, expected cells and the pass flag (CONUS box, all days).
WITH deliveries AS (
    SELECT valid_time, delivery FROM era5_instant
    UNION ALL SELECT valid_time, delivery FROM era5_accum
    UNION ALL SELECT valid_time, delivery FROM era5_max
),
first_delivery AS (SELECT valid_time, min(delivery) AS delivery FROM deliveries GROUP BY valid_time),
i AS (SELECT x.* FROM era5_instant x JOIN first_delivery USING (valid_time, delivery) WHERE latitude BETWEEN 24 AND 58 AND longitude BETWEEN -130 AND -60),
a AS (SELECT x.* FROM era5_accum x JOIN first_delivery USING (valid_time, delivery) WHERE latitude BETWEEN 24 AND 58 AND longitude BETWEEN -130 AND -60),
m AS (SELECT x.* FROM era5_max x JOIN first_delivery USING (valid_time, delivery) WHERE latitude BETWEEN 24 AND 58 AND longitude BETWEEN -130 AND -60),
joined AS (
    SELECT * FROM i FULL JOIN a USING (delivery, valid_time, latitude, longitude)
                    FULL JOIN m USING (delivery, valid_time, latitude, longitude)
),
merged AS (
    SELECT delivery, valid_time, latitude, longitude,
           (CASE WHEN isfinite(t2m) OR isinf(t2m) THEN t2m END) AS t2m, (CASE WHEN isfinite(d2m) OR isinf(d2m) THEN d2m END) AS d2m, (CASE WHEN isfinite(u10) OR isinf(u10) THEN u10 END) AS u10, (CASE WHEN isfinite(v10) OR isinf(v10) THEN v10 END) AS v10, (CASE WHEN isfinite(u100) OR isinf(u100) THEN u100 END) AS u100, (CASE WHEN isfinite(v100) OR isinf(v100) THEN v100 END) AS v100, (CASE WHEN isfinite(tcc) OR isinf(tcc) THEN tcc END) AS tcc, (CASE WHEN isfinite(hcc) OR isinf(hcc) THEN hcc END) AS hcc, (CASE WHEN isfinite(mcc) OR isinf(mcc) THEN mcc END) AS mcc, (CASE WHEN isfinite(lcc) OR isinf(lcc) THEN lcc END) AS lcc, (CASE WHEN isfinite(z) OR isinf(z) THEN z END) AS z, (CASE WHEN isfinite(ssrd) OR isinf(ssrd) THEN ssrd END) AS ssrd, (CASE WHEN isfinite(fdir) OR isinf(fdir) THEN fdir END) AS fdir, (CASE WHEN isfinite(fg10) OR isinf(fg10) THEN fg10 END) AS fg10
    FROM joined
),
points AS (SELECT count(DISTINCT (latitude, longitude)) AS n FROM merged)
SELECT CAST(timezone('UTC', valid_time) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE t2m IS NULL OR d2m IS NULL OR u10 IS NULL OR v10 IS NULL OR u100 IS NULL OR v100 IS NULL OR tcc IS NULL OR hcc IS NULL OR mcc IS NULL OR lcc IS NULL OR z IS NULL OR ssrd IS NULL OR fdir IS NULL OR fg10 IS NULL) AS missing,
       CAST((SELECT n FROM points) * 24 AS BIGINT) AS expected,
       count(*) = (SELECT n FROM points) * 24
         AND count(*) FILTER (WHERE t2m IS NULL OR d2m IS NULL OR u10 IS NULL OR v10 IS NULL OR u100 IS NULL OR v100 IS NULL OR tcc IS NULL OR hcc IS NULL OR mcc IS NULL OR lcc IS NULL OR z IS NULL OR ssrd IS NULL OR fdir IS NULL OR fg10 IS NULL) = 0 AS passed
FROM merged
GROUP BY 1
