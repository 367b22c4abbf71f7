-- Product order of every run: time, then GFS station-id string or HRRR y, x; points without a place last.
WITH e AS (
    SELECT source, run_time, valid_time, latitude, longitude, max(y) AS y, max(x) AS x FROM grib_messages GROUP BY ALL
),
f AS (
    SELECT *, CASE WHEN source = 'gfs'
                   THEN '+' || CASE WHEN round_even(latitude, 2) < 0 THEN printf('%06.2f', round_even(latitude, 2)) ELSE printf('%05.2f', round_even(latitude, 2)) END || CASE WHEN round_even(CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END, 2) < 0 THEN printf('%07.2f', round_even(CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END, 2)) ELSE printf('%06.2f', round_even(CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END, 2)) END || '/' END AS who_am_i
           , (latitude = 'nan'::DOUBLE OR longitude = 'nan'::DOUBLE OR (source = 'hrrr' AND (y IS NULL OR x IS NULL))) AS unplaced
    FROM e
)
SELECT source, run_time, valid_time, latitude, longitude, y, x,
       row_number() OVER (PARTITION BY source, run_time
                          ORDER BY valid_time, unplaced, CASE WHEN NOT unplaced THEN who_am_i END,
                                   CASE WHEN NOT unplaced AND source = 'hrrr' THEN y END,
                                   CASE WHEN NOT unplaced AND source = 'hrrr' THEN x END, latitude, longitude) AS seq
FROM f
