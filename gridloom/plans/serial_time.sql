-- Distinct valid times as serial days since 1899-12-30, and back to whole seconds.
WITH t AS (SELECT DISTINCT valid_time FROM era5_instant),
s AS (SELECT valid_time, (epoch(valid_time) + 2209161600) / 86400e0 AS serial FROM t)
SELECT valid_time, serial,
       make_timestamp(CAST(round_even(serial * 86400e0 - 2209161600, 0) AS BIGINT) * 1000000) AS back
FROM s
