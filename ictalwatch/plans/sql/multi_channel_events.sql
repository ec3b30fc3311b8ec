-- uses: threshold_alerts
WITH qualifying AS (
    SELECT subject_id, ingest_time, coalesce(
        ingest_time > lag(ingest_time) OVER (PARTITION BY subject_id ORDER BY ingest_time) + INTERVAL 16 SECOND,
        true) AS opens
    FROM threshold_alerts
    GROUP BY subject_id, ingest_time
    HAVING count(DISTINCT channel) >= 3
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY subject_id ORDER BY ingest_time) AS event_no FROM qualifying
)
SELECT subject_id, min(ingest_time) AS first_alert, max(ingest_time) AS last_alert,
    count(DISTINCT ingest_time) AS n_moments, CAST(count(DISTINCT channel) AS INT) AS n_channels,
    max(score) AS peak_score
FROM numbered JOIN threshold_alerts USING (subject_id, ingest_time)
GROUP BY subject_id, event_no
