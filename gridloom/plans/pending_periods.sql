-- Expected periods before 2024-04-06 with no successful record.
WITH s AS (SELECT DISTINCT series FROM fetch_ledger),
sched AS (
    SELECT series,
           CASE WHEN starts_with(series, 'era5/') OR starts_with(series, 'efield/') OR series = 'hrrr_history/TX' THEN 'day'
                WHEN series = 'hrrr_history/CONUS' THEN 'month'
                WHEN series = 'hrrr_forecast/CONUS' THEN 'day'
                WHEN series = 'gfs/NorthAmerica' THEN '6h' END AS step,
           CASE WHEN starts_with(series, 'era5/') OR starts_with(series, 'efield/') OR series = 'hrrr_history/TX'
                    THEN TIMESTAMP '2024-02-26 00:00:00'
                WHEN series = 'hrrr_history/CONUS' THEN TIMESTAMP '2024-02-01 00:00:00'
                WHEN series = 'hrrr_forecast/CONUS' THEN TIMESTAMP '2024-02-26 12:00:00'
                WHEN series = 'gfs/NorthAmerica' THEN TIMESTAMP '2024-03-31 00:00:00' END AS start
    FROM s
),
expected AS (
    SELECT series, unnest(generate_series(start, TIMESTAMP '2024-04-05 23:59:59.999999', CASE step WHEN 'day' THEN INTERVAL 1 DAY WHEN 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 6 HOUR END)) AS period
    FROM sched WHERE step IS NOT NULL
),
done AS (SELECT DISTINCT series, timezone('UTC', period) AS period FROM fetch_ledger WHERE status)
SELECT series, period FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.series = e.series AND done.period = e.period)
