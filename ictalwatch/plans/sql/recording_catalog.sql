-- uses: tape_files
SELECT file_path, subject_id, tape, file_format,
    CAST(row_number() OVER (PARTITION BY subject_id, file_format ORDER BY file_path) AS INT) AS play_order,
    n_bytes, count(replay_id) AS n_replays, max(started_at) AS last_started_at
FROM tape_files LEFT JOIN tape_replays USING (subject_id, tape)
GROUP BY file_path, subject_id, tape, file_format, n_bytes
