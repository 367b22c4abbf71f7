-- Times and groups in feed URLs and published names; first matching pattern wins.
WITH n AS (
    SELECT 'feed' AS kind, url AS name FROM url_ledger
    UNION ALL
    SELECT 'drive' AS kind, filename AS name FROM drive_files
)
SELECT kind, name,
       CASE WHEN regexp_matches(name, '\d{8}T\d{6}-\d{2}')
                THEN try_strptime(regexp_extract(name, '(\d{8}T\d{6})-\d{2}', 1), '%Y%m%dT%H%M%S')
            WHEN regexp_matches(name, '\d{4}-\d{2}-\d{2}T\d{2}')
                THEN try_strptime(regexp_extract(name, '\d{4}-\d{2}-\d{2}T\d{2}', 0), '%Y-%m-%dT%H')
            WHEN regexp_matches(name, '(CONUS|TX)_\d{4}_\d{2}_\d{2}')
                THEN try_strptime(regexp_extract(name, '(?:CONUS|TX)_(\d{4}_\d{2}_\d{2})', 1), '%Y_%m_%d')
            WHEN regexp_matches(name, '\d{8}')
                THEN try_strptime(regexp_extract(name, '\d{8}', 0), '%Y%m%d')
       END AS file_time,
       CASE WHEN regexp_matches(name, '\d{8}T\d{6}-\d{2}') THEN regexp_extract(name, '\d{8}T\d{6}-(\d{2})', 1) END AS grp
FROM n
