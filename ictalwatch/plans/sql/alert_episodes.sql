-- uses: episode_alerts
SELECT subject_id, channel, first_alert, max(ingest_time) AS last_alert, count(*) AS n_alerts,
    max(score) AS peak_score, first(ingest_time ORDER BY score DESC, ingest_time) AS peak_time
FROM episode_alerts
GROUP BY subject_id, channel, first_alert
