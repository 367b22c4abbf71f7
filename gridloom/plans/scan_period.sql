-- With no day range given, every landed row.
SELECT * FROM era5_instant
