-- uses: episode_alerts
SELECT subject_id, channel, first_alert, observer_id, min(ingest_time) AS notify_time,
    arg_min(score, ingest_time) AS score
FROM episode_alerts JOIN observer_shifts USING (subject_id)
WHERE shift_start <= ingest_time AND (shift_end IS NULL OR shift_end > ingest_time)
GROUP BY subject_id, channel, first_alert, observer_id
