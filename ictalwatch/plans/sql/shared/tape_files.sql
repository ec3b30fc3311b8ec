-- The recordings whose path names a subject and a tape.
WITH files AS (
    SELECT file_path, 'edf' AS file_format, octet_length(content) AS n_bytes FROM edf_files
    UNION ALL
    SELECT file_path, 'csv', strlen(content) FROM csv_files
), named AS (
    SELECT *, regexp_extract(file_path, '^[A-Za-z0-9]+') AS subject_id,
        regexp_extract(file_path, '_([A-Za-z0-9]+)\.', 1) AS tape
    FROM files
)
SELECT * FROM named
WHERE subject_id != '' AND tape != ''
    AND file_path = subject_id || '/' || subject_id || '_' || tape || '.' || file_format
