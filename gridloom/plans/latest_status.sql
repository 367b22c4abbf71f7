-- Latest record (largest attempt) of each series and period.
WITH d AS (SELECT DISTINCT * FROM fetch_ledger)
SELECT series, period, status, attempt, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series, period ORDER BY attempt DESC) AS rn FROM d
) WHERE rn = 1
