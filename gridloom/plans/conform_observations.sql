-- Raw reanalysis rows in the canonical observation schema, NaN as NULL.
SELECT 'era5' AS source, valid_time AS run_time, valid_time, latitude, longitude, delivery,
       (CASE WHEN isfinite(t2m) OR isinf(t2m) THEN t2m END) AS t2m, (CASE WHEN isfinite(d2m) OR isinf(d2m) THEN d2m END) AS d2m,
       (CASE WHEN isfinite(u10) OR isinf(u10) THEN u10 END) AS u10, (CASE WHEN isfinite(v10) OR isinf(v10) THEN v10 END) AS v10,
       (CASE WHEN isfinite(u100) OR isinf(u100) THEN u100 END) AS u100, (CASE WHEN isfinite(v100) OR isinf(v100) THEN v100 END) AS v100,
       (CASE WHEN isfinite(tcc) OR isinf(tcc) THEN tcc END) AS tcc, (CASE WHEN isfinite(hcc) OR isinf(hcc) THEN hcc END) AS hcc,
       (CASE WHEN isfinite(mcc) OR isinf(mcc) THEN mcc END) AS mcc, (CASE WHEN isfinite(lcc) OR isinf(lcc) THEN lcc END) AS lcc,
       (CASE WHEN isfinite(z) OR isinf(z) THEN z END) AS z
FROM era5_instant
