-- Days 2024-03-07..2024-04-05 of each daily folder with no file of that date.
WITH f AS (SELECT unnest(['ERA5_Daily', 'Efield_1D', 'Efield_3D', 'HRRR_History_TX', 'HRRR_Forecast']) AS folder),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-03-07', TIMESTAMP '2024-04-05', INTERVAL 1 DAY)) AS DATE) AS day),
d AS (
    SELECT folder, regexp_extract(filename, '\d{8}', 0) AS d8,
           replace(replace(regexp_extract(filename, '\d{4}-\d{2}-\d{2}|\d{4}_\d{2}_\d{2}', 0), '-', ''), '_', '') AS dd
    FROM drive_files
),
present AS (
    SELECT DISTINCT folder, CAST(CASE WHEN d8 <> '' THEN try_strptime(d8, '%Y%m%d')
                                      WHEN dd <> '' THEN try_strptime(dd, '%Y%m%d') END AS DATE) AS day
    FROM d
)
SELECT f.folder, days.day FROM f CROSS JOIN days
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.folder = f.folder AND p.day = days.day)
