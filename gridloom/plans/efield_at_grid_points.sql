-- The field of every snapshot of each model at the points of the global forecast grid.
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
points AS (
    SELECT DISTINCT latitude, CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS longitude
    FROM grid_points WHERE grid = 'gfs'
),
times AS (SELECT DISTINCT model, valid_time FROM cells)
SELECT strftime(timezone('UTC', valid_time), '%Y%m%d') || '_' || model AS product, model, valid_time, latitude, longitude, ex, ey
FROM times CROSS JOIN points LEFT JOIN cells USING (model, valid_time, latitude, longitude)
