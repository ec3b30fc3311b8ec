-- uses: stored_windows
SELECT note_id, note.subject_id, count(score) AS n_scored, count(*) FILTER (score > 0.25) AS n_alerts,
    CASE WHEN n_scored = 0 THEN 'unmonitored' WHEN n_alerts = 0 THEN 'missed' ELSE 'detected' END AS outcome,
    first(channel ORDER BY ingest_time, score DESC, channel) FILTER (score > 0.25) AS first_channel,
    min(epoch_us(ingest_time) - epoch_us(onset_time)) FILTER (score > 0.25) / 1000000 AS latency_seconds
FROM seizure_notes note
LEFT JOIN stored_windows w
    ON w.subject_id = note.subject_id AND onset_time < ingest_time AND ingest_time < end_time + INTERVAL 16 SECOND
WHERE end_time > onset_time
GROUP BY note_id, note.subject_id
