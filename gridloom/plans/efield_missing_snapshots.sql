-- Half-hour slots of each model's covered UTC days with no snapshot row.
WITH present AS (
    SELECT DISTINCT model, try_strptime(regexp_extract(url, '(\d{8}T\d{6})-\d{2}', 1), '%Y%m%dT%H%M%S') AS valid_time
    FROM efield_rows
),
timed AS (SELECT * FROM present WHERE valid_time IS NOT NULL),
span AS (SELECT model, date_trunc('day', min(valid_time)) AS first, date_trunc('day', max(valid_time)) AS last FROM timed GROUP BY model),
expected AS (
    SELECT model, unnest(generate_series(first, last + INTERVAL 1 DAY - INTERVAL 30 MINUTE, INTERVAL 30 MINUTE)) AS valid_time
    FROM span
)
SELECT model, valid_time FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM timed t WHERE t.model = e.model AND t.valid_time = e.valid_time)
