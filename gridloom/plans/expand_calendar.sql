-- Each series' recorded range expanded into period starts by its step.
WITH r AS (SELECT series, min(period) AS f, max(period) AS l FROM fetch_ledger GROUP BY series),
s AS (SELECT series, timezone('UTC', f) AS f, timezone('UTC', l) AS l, CASE WHEN starts_with(series, 'era5/') OR starts_with(series, 'efield/') OR series = 'hrrr_history/TX' THEN 'day'
                WHEN series = 'hrrr_history/CONUS' THEN 'month'
                WHEN series = 'hrrr_forecast/CONUS' THEN 'day'
                WHEN series = 'gfs/NorthAmerica' THEN '6h' END AS step FROM r)
SELECT series, unnest(generate_series(f, l, CASE step WHEN 'day' THEN INTERVAL 1 DAY WHEN 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 6 HOUR END)) AS period FROM s WHERE step IS NOT NULL
