-- Dense daily fields: observed times x distinct latitudes x distinct longitudes per model and day.
WITH r AS (
    SELECT url, model, landed_at, feature_index,
           CASE WHEN isfinite(ex) OR isinf(ex) THEN ex END AS ex,
           CASE WHEN isfinite(ey) OR isinf(ey) THEN ey END AS ey,
           distance_nearest_station AS near,
           try_strptime(regexp_extract(url, '(\d{8}T\d{6})-\d{2}', 1), '%Y%m%dT%H%M%S') AS valid_time,
           coordinates[1] AS longitude, coordinates[2] AS latitude
    FROM efield_rows
),
c AS (
    SELECT *, strftime(valid_time, '%Y%m%d') || '_' || model AS product FROM r
    WHERE valid_time IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
      AND ex IS NOT NULL AND ey IS NOT NULL AND near IS NOT NULL
),
cells AS (
    SELECT product, valid_time, latitude, longitude, ex, ey, near FROM (
        SELECT *, row_number() OVER (PARTITION BY product, valid_time, latitude, longitude
                                     ORDER BY url DESC, feature_index DESC) AS rn
        FROM c
    ) WHERE rn = 1
),
times AS (SELECT DISTINCT product, valid_time FROM cells),
lats AS (SELECT DISTINCT product, latitude FROM cells),
lons AS (SELECT DISTINCT product, longitude FROM cells),
grid AS (SELECT * FROM times JOIN lats USING (product) JOIN lons USING (product)),
first AS (SELECT product, min(valid_time) AS first_time FROM times GROUP BY product),
near AS (
    SELECT cells.product, latitude, longitude, CASE WHEN near <> -1 THEN near END AS near
    FROM cells JOIN first ON cells.product = first.product AND cells.valid_time = first.first_time
)
SELECT g.product, g.valid_time, g.latitude, g.longitude, cells.ex, cells.ey, near.near,
       CAST(epoch(g.valid_time) - epoch(first.first_time) AS BIGINT) AS offset_seconds
FROM grid g
JOIN first ON g.product = first.product
LEFT JOIN cells ON cells.product = g.product AND cells.valid_time = g.valid_time
               AND cells.latitude = g.latitude AND cells.longitude = g.longitude
LEFT JOIN near ON near.product = g.product AND near.latitude = g.latitude AND near.longitude = g.longitude
