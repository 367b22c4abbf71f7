-- Per series: periods, succeeded and failed by latest record, distinct attempts, range.
WITH d AS (SELECT DISTINCT * FROM fetch_ledger),
latest AS (SELECT series, period, arg_max(status, attempt) AS status FROM d GROUP BY series, period),
tries AS (SELECT series, count(DISTINCT attempt) AS attempts FROM d GROUP BY series)
SELECT l.series, count(*) AS periods, count(*) FILTER (WHERE status) AS succeeded,
       count(*) FILTER (WHERE NOT status) AS failed, any_value(t.attempts) AS attempts,
       min(period) AS first_period, max(period) AS last_period
FROM latest l JOIN tries t USING (series)
GROUP BY l.series
