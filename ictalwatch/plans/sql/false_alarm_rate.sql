-- uses: stored_windows, multi_channel_events
WITH monitored AS (
    SELECT subject_id, count(DISTINCT ingest_time) * 4 / 3600 AS monitored_hours
    FROM stored_windows
    WHERE score IS NOT NULL
    GROUP BY subject_id
), judged AS (
    SELECT subject_id, EXISTS (
        SELECT 1 FROM seizure_notes note
        WHERE note.subject_id = e.subject_id AND end_time > onset_time
            AND onset_time < last_alert AND end_time + INTERVAL 16 SECOND > first_alert) AS is_true
    FROM multi_channel_events e
)
SELECT subject_id, monitored_hours, count(is_true) AS n_events, count(*) FILTER (NOT is_true) AS n_false,
    n_false / monitored_hours AS false_per_hour
FROM monitored LEFT JOIN judged USING (subject_id)
GROUP BY subject_id, monitored_hours
