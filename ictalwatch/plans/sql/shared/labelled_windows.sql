-- Each scored window, and whether it overlaps a noted seizure.
-- uses: stored_windows
SELECT *, EXISTS (
    SELECT 1 FROM seizure_notes note
    WHERE note.subject_id = w.subject_id AND end_time > onset_time
        AND onset_time < ingest_time AND ingest_time < end_time + INTERVAL 16 SECOND) AS is_positive
FROM stored_windows w
WHERE score IS NOT NULL
