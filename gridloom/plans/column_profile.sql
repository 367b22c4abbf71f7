-- Per value column: rows, present, missing (NULL or NaN), min and max.
SELECT 't2m' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(t2m) OR isinf(t2m) THEN t2m END)) AS present,
       count(*) - count((CASE WHEN isfinite(t2m) OR isinf(t2m) THEN t2m END)) AS missing,
       min((CASE WHEN isfinite(t2m) OR isinf(t2m) THEN t2m END)) AS min_value, max((CASE WHEN isfinite(t2m) OR isinf(t2m) THEN t2m END)) AS max_value
FROM era5_instant
UNION ALL
SELECT 'd2m' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(d2m) OR isinf(d2m) THEN d2m END)) AS present,
       count(*) - count((CASE WHEN isfinite(d2m) OR isinf(d2m) THEN d2m END)) AS missing,
       min((CASE WHEN isfinite(d2m) OR isinf(d2m) THEN d2m END)) AS min_value, max((CASE WHEN isfinite(d2m) OR isinf(d2m) THEN d2m END)) AS max_value
FROM era5_instant
UNION ALL
SELECT 'u10' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(u10) OR isinf(u10) THEN u10 END)) AS present,
       count(*) - count((CASE WHEN isfinite(u10) OR isinf(u10) THEN u10 END)) AS missing,
       min((CASE WHEN isfinite(u10) OR isinf(u10) THEN u10 END)) AS min_value, max((CASE WHEN isfinite(u10) OR isinf(u10) THEN u10 END)) AS max_value
FROM era5_instant
UNION ALL
SELECT 'v10' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(v10) OR isinf(v10) THEN v10 END)) AS present,
       count(*) - count((CASE WHEN isfinite(v10) OR isinf(v10) THEN v10 END)) AS missing,
       min((CASE WHEN isfinite(v10) OR isinf(v10) THEN v10 END)) AS min_value, max((CASE WHEN isfinite(v10) OR isinf(v10) THEN v10 END)) AS max_value
FROM era5_instant
UNION ALL
SELECT 'u100' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(u100) OR isinf(u100) THEN u100 END)) AS present,
       count(*) - count((CASE WHEN isfinite(u100) OR isinf(u100) THEN u100 END)) AS missing,
       min((CASE WHEN isfinite(u100) OR isinf(u100) THEN u100 END)) AS min_value, max((CASE WHEN isfinite(u100) OR isinf(u100) THEN u100 END)) AS max_value
FROM era5_instant
UNION ALL
SELECT 'v100' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(v100) OR isinf(v100) THEN v100 END)) AS present,
       count(*) - count((CASE WHEN isfinite(v100) OR isinf(v100) THEN v100 END)) AS missing,
       min((CASE WHEN isfinite(v100) OR isinf(v100) THEN v100 END)) AS min_value, max((CASE WHEN isfinite(v100) OR isinf(v100) THEN v100 END)) AS max_value
FROM era5_instant
UNION ALL
SELECT 'tcc' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(tcc) OR isinf(tcc) THEN tcc END)) AS present,
       count(*) - count((CASE WHEN isfinite(tcc) OR isinf(tcc) THEN tcc END)) AS missing,
       min((CASE WHEN isfinite(tcc) OR isinf(tcc) THEN tcc END)) AS min_value, max((CASE WHEN isfinite(tcc) OR isinf(tcc) THEN tcc END)) AS max_value
FROM era5_instant
UNION ALL
SELECT 'hcc' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(hcc) OR isinf(hcc) THEN hcc END)) AS present,
       count(*) - count((CASE WHEN isfinite(hcc) OR isinf(hcc) THEN hcc END)) AS missing,
       min((CASE WHEN isfinite(hcc) OR isinf(hcc) THEN hcc END)) AS min_value, max((CASE WHEN isfinite(hcc) OR isinf(hcc) THEN hcc END)) AS max_value
FROM era5_instant
UNION ALL
SELECT 'mcc' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(mcc) OR isinf(mcc) THEN mcc END)) AS present,
       count(*) - count((CASE WHEN isfinite(mcc) OR isinf(mcc) THEN mcc END)) AS missing,
       min((CASE WHEN isfinite(mcc) OR isinf(mcc) THEN mcc END)) AS min_value, max((CASE WHEN isfinite(mcc) OR isinf(mcc) THEN mcc END)) AS max_value
FROM era5_instant
UNION ALL
SELECT 'lcc' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(lcc) OR isinf(lcc) THEN lcc END)) AS present,
       count(*) - count((CASE WHEN isfinite(lcc) OR isinf(lcc) THEN lcc END)) AS missing,
       min((CASE WHEN isfinite(lcc) OR isinf(lcc) THEN lcc END)) AS min_value, max((CASE WHEN isfinite(lcc) OR isinf(lcc) THEN lcc END)) AS max_value
FROM era5_instant
UNION ALL
SELECT 'z' AS column_name, count(*) AS rows, count((CASE WHEN isfinite(z) OR isinf(z) THEN z END)) AS present,
       count(*) - count((CASE WHEN isfinite(z) OR isinf(z) THEN z END)) AS missing,
       min((CASE WHEN isfinite(z) OR isinf(z) THEN z END)) AS min_value, max((CASE WHEN isfinite(z) OR isinf(z) THEN z END)) AS max_value
FROM era5_instant
