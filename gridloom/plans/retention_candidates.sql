-- Live files dated before 2024-04-06 minus the folder's age in days.
WITH d AS (
    SELECT *, regexp_extract(filename, '\d{8}', 0) AS d8,
           replace(replace(regexp_extract(filename, '\d{4}-\d{2}-\d{2}|\d{4}_\d{2}_\d{2}', 0), '-', ''), '_', '') AS dd
    FROM drive_files WHERE shelf = 'live'
),
e AS (
    SELECT *, CAST(CASE WHEN d8 <> '' THEN try_strptime(d8, '%Y%m%d')
                        WHEN dd <> '' THEN try_strptime(dd, '%Y%m%d') END AS DATE) AS file_date
    FROM d
)
SELECT file_id, folder, filename, file_date FROM e
WHERE file_date < DATE '2024-04-06' - CAST(CASE folder WHEN 'GFS_Forecast' THEN 7 WHEN 'ERA5_Daily' THEN 14
                                                       WHEN 'HRRR_History_TX' THEN 30 ELSE 30 END AS INTEGER)
