-- One row per folder and filename: archive first, then latest modified, then largest file_id.
SELECT folder, filename, file_id, shelf, created, modified, size FROM (
    SELECT *, row_number() OVER (PARTITION BY folder, filename
                                 ORDER BY (shelf = 'archive') DESC, modified DESC, file_id DESC) AS rn
    FROM drive_files
) WHERE rn = 1
