-- Archive-shelf names labelled against live files of the same folder and name (overwrite off).
WITH produced AS (SELECT DISTINCT folder, filename FROM drive_files WHERE shelf = 'archive'),
live AS (SELECT folder, filename, count(*) AS n FROM drive_files WHERE shelf = 'live' GROUP BY folder, filename)
SELECT p.folder, p.filename,
       CASE WHEN coalesce(live.n, 0) = 0 THEN 'new' ELSE 'skip' END AS action,
       CAST(coalesce(live.n, 0) AS BIGINT) AS live_count
FROM produced p LEFT JOIN live USING (folder, filename)
