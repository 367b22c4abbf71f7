-- Runs of strong snapshots (200 mV/km at any point), at most two hours apart, per model.
WITH r AS (
    SELECT model, url, feature_index, coordinates[1] AS longitude, coordinates[2] AS latitude, CAST(ex AS DOUBLE) AS ex, CAST(ey AS DOUBLE) AS ey,
           timezone('UTC', try_strptime(regexp_extract(url, '([0-9]{8}T[0-9]{6})-[0-9]{2}', 1), '%Y%m%dT%H%M%S')) AS t, distance_nearest_station AS d
    FROM efield_rows
),
cells AS (
    SELECT model, t, longitude, latitude, sqrt(ex * ex + ey * ey) AS strength FROM r
    WHERE t IS NOT NULL AND (isfinite(longitude) OR isinf(longitude)) AND (isfinite(latitude) OR isinf(latitude))
      AND (isfinite(ex) OR isinf(ex)) AND (isfinite(ey) OR isinf(ey)) AND (isfinite(d) OR isinf(d))
    QUALIFY row_number() OVER (PARTITION BY model, t, longitude, latitude ORDER BY url DESC, feature_index DESC) = 1
),
strong AS (SELECT * FROM cells WHERE strength >= 200),
snapshots AS (SELECT DISTINCT model, t FROM strong),
begun AS (SELECT *, t - lag(t) OVER (PARTITION BY model ORDER BY t) AS gap FROM snapshots),
numbered AS (SELECT model, t, count(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 2 HOUR) OVER (PARTITION BY model ORDER BY t) AS storm FROM begun),
placed AS (
    SELECT s.*, storm, row_number() OVER (PARTITION BY model, storm ORDER BY strength DESC, t, longitude, latitude) AS place
    FROM strong s JOIN numbered USING (model, t)
)
SELECT model, min(t) AS first_time, max(t) AS last_time, count(DISTINCT t) AS snapshots, count(DISTINCT (longitude, latitude)) AS points,
       max(strength) AS peak, max(t) FILTER (WHERE place = 1) AS peak_time,
       max(longitude) FILTER (WHERE place = 1) AS longitude, max(latitude) FILTER (WHERE place = 1) AS latitude
FROM placed GROUP BY model, storm
