-- Expected leads of every run, flagged when any message has that lead.
WITH runs AS (SELECT DISTINCT source, run_time FROM grib_messages),
leads AS (
    SELECT source, run_time,
           unnest(CASE WHEN source = 'gfs' THEN list_concat(range(0, 121), range(123, 385, 3))
                       WHEN source = 'hrrr' AND hour(timezone('UTC', run_time)) = 12 THEN range(1, 49)
                       WHEN source = 'hrrr' THEN [1] END) AS lead
    FROM runs
),
seen AS (SELECT DISTINCT source, run_time, lead_hours FROM grib_messages)
SELECT l.source, l.run_time, CAST(l.lead AS INTEGER) AS lead_hours,
       l.run_time + to_hours(CAST(l.lead AS BIGINT)) AS valid_time,
       s.source IS NOT NULL AS present
FROM leads l LEFT JOIN seen s ON s.source = l.source AND s.run_time = l.run_time AND s.lead_hours = l.lead
