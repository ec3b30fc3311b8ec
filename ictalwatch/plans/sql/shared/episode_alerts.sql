-- Each alert with the first alert of its episode.
-- uses: threshold_alerts
WITH marked AS (
    SELECT *, coalesce(ingest_time > lag(ingest_time) OVER in_order + INTERVAL 4 SECOND, true) AS opens
    FROM threshold_alerts
    WINDOW in_order AS (PARTITION BY subject_id, channel ORDER BY ingest_time)
)
SELECT *, max(ingest_time) FILTER (opens) OVER (PARTITION BY subject_id, channel ORDER BY ingest_time) AS first_alert
FROM marked
