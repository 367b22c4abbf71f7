-- Instant rows of 2024-02-26..2024-03-16 appended to all gust rows, by column name.
SELECT delivery, valid_time, latitude, longitude, t2m, NULL::DOUBLE AS fg10
FROM era5_instant
WHERE timezone('UTC', valid_time) >= TIMESTAMP '2024-02-26' AND timezone('UTC', valid_time) < TIMESTAMP '2024-03-17'
UNION ALL
SELECT delivery, valid_time, latitude, longitude, NULL::DOUBLE AS t2m, fg10 FROM era5_max
