-- Per folder, eight-digit dates held by two or more files, with the sorted names.
WITH d AS (SELECT folder, filename, regexp_extract(filename, '\d{8}', 0) AS file_date FROM drive_files)
SELECT folder, file_date, count(*) AS files, list_sort(list(filename)) AS names
FROM d WHERE file_date <> ''
GROUP BY folder, file_date HAVING count(*) >= 2
