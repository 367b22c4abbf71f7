-- Listing of reanalysis products after missing days are uploaded, quarters replaced and old days archived.
WITH gate AS (SELECT * FROM {era5_daily_gate}),
listed AS (SELECT * FROM drive_files WHERE folder IN ('ERA5_Daily', 'ERA5_Quarterly')),
daily AS (
    SELECT 'ERA5_Daily' AS folder, strftime(day, '%Y%m%d') || '.pww' AS filename, 24 AS times, expected // 24 AS stations
    FROM gate
    WHERE passed AND filename NOT IN (SELECT filename FROM listed WHERE folder = 'ERA5_Daily' AND filename IS NOT NULL)
),
raw AS (
    SELECT valid_time, delivery, latitude, longitude,
           len(list_filter([t2m, d2m, u10, v10, u100, v100, tcc, hcc, mcc, lcc, z], lambda x: x IS NOT NULL AND NOT isnan(x))) AS present
    FROM era5_instant
    UNION ALL
    SELECT valid_time, delivery, latitude, longitude, len(list_filter([ssrd, fdir], lambda x: x IS NOT NULL AND NOT isnan(x))) FROM era5_accum
    UNION ALL
    SELECT valid_time, delivery, latitude, longitude, len(list_filter([fg10], lambda x: x IS NOT NULL AND NOT isnan(x))) FROM era5_max
),
cells AS (
    SELECT timezone('UTC', valid_time) AS hour, latitude, longitude, present
    FROM raw JOIN (SELECT valid_time, min(delivery) AS delivery FROM raw GROUP BY valid_time) USING (valid_time, delivery)
    WHERE latitude BETWEEN 24 AND 58 AND longitude BETWEEN -130 AND -60
),
-- An hour without any value is not packed.
quarterly AS (
    SELECT 'ERA5_Quarterly' AS folder, 'NorthAmerican' || year(hour) || '_Q' || quarter(hour) || '.pww' AS filename,
           count(DISTINCT hour) AS times, count(DISTINCT (latitude, longitude)) AS stations
    FROM cells
    WHERE hour IN (SELECT hour FROM cells WHERE present > 0)
    GROUP BY ALL
),
shelved AS (
    SELECT folder, filename, file_id, shelf AS old_shelf, shelf, CAST(NULL AS BIGINT) AS times, CAST(NULL AS BIGINT) AS stations
    FROM listed
    WHERE folder = 'ERA5_Daily' OR shelf <> 'live' OR filename NOT IN (SELECT filename FROM quarterly)
    UNION ALL SELECT folder, filename, NULL, NULL, 'live', times, stations FROM daily
    UNION ALL SELECT folder, filename, NULL, NULL, 'live', times, stations FROM quarterly
)
SELECT folder, filename, file_id, old_shelf,
       CASE WHEN folder = 'ERA5_Daily' AND shelf = 'live'
                 AND try_strptime(nullif(regexp_extract(filename, '[0-9]{8}'), ''), '%Y%m%d') < DATE '2024-04-06' - 14
            THEN 'archive' ELSE shelf END AS shelf,
       times, stations
FROM shelved
