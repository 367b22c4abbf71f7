-- The last three files of each folder by filename, then file_id.
SELECT folder, rank, filename, file_id FROM (
    SELECT folder, filename, file_id,
           CAST(row_number() OVER (PARTITION BY folder ORDER BY filename DESC, file_id DESC) AS INTEGER) AS rank
    FROM drive_files
) WHERE rank <= 3
