-- The landing table read back equals every message plus its UTC run day.
SELECT *, CAST(timezone('UTC', run_time) AS DATE) AS run_day FROM grib_messages
