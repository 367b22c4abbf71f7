-- The two field models at each point, over the snapshots in which both have a value there.
WITH r AS (
    SELECT url, model, feature_index, distance_nearest_station AS near,
           CASE WHEN (isfinite(ex) OR isinf(ex)) THEN ex END AS ex,
           CASE WHEN (isfinite(ey) OR isinf(ey)) THEN ey END AS ey,
           timezone('UTC', try_strptime(regexp_extract(url, '(\d{8}T\d{6})-\d{2}', 1), '%Y%m%dT%H%M%S')) AS valid_time,
           coordinates[1] AS longitude, coordinates[2] AS latitude
    FROM efield_rows
),
cells AS (
    SELECT * FROM r
    WHERE valid_time IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
      AND (isfinite(longitude) OR isinf(longitude)) AND (isfinite(latitude) OR isinf(latitude))
      AND ex IS NOT NULL AND ey IS NOT NULL AND near IS NOT NULL AND (isfinite(near) OR isinf(near))
    QUALIFY row_number() OVER (PARTITION BY model, valid_time, latitude, longitude ORDER BY url DESC, feature_index DESC) = 1
),
strength AS (
    SELECT *, CAST(ex AS DOUBLE) AS x, CAST(ey AS DOUBLE) AS y, sqrt(x * x + y * y) AS s FROM cells
),
pairs AS (
    SELECT longitude, latitude, valid_time, a.s AS one, b.s AS three, (b.x - a.x) ** 2 + (b.y - a.y) ** 2 AS off
    FROM (FROM strength WHERE model = '1D') a JOIN (FROM strength WHERE model = '3D') b USING (longitude, latitude, valid_time)
)
SELECT longitude, latitude, count(*) AS snapshots, avg(one) AS mean_1d, avg(three) AS mean_3d,
       max(one) AS peak_1d, max(three) AS peak_3d,
       first(valid_time ORDER BY one DESC, valid_time) AS peak_1d_time,
       first(valid_time ORDER BY three DESC, valid_time) AS peak_3d_time,
       sqrt(avg(off)) AS vector_rmse
FROM pairs GROUP BY longitude, latitude
