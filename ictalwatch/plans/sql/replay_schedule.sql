-- uses: csv_file_audit, tape_files
WITH measured AS (
    SELECT *, TRY_CAST(round_even((last_time_s + 1 / 256) * 1e6, 0) AS BIGINT) AS exact_us,
        CASE WHEN n_frames = 0 THEN 'no_frames' WHEN last_time_s < 0 THEN 'negative_clock'
             WHEN exact_us IS NULL THEN 'clock_overflow' ELSE 'ok' END AS own_status,
        IF(own_status = 'ok', exact_us, 0) AS length_us
    FROM csv_file_audit JOIN tape_files USING (file_path)
)
SELECT file_path, subject_id, tape,
    TRY_CAST(sum(length_us) OVER (PARTITION BY subject_id ORDER BY file_path) - length_us AS BIGINT) AS offset_us,
    length_us, IF(offset_us IS NULL, 'beyond_calendar', own_status) AS status
FROM measured
