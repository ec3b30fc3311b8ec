-- uses: stream_threshold_alerts
WITH RECURSIVE due AS MATERIALIZED (
    SELECT observer_id, subject_id, ingest_time AS page_time,
        CAST(count(DISTINCT rule_id) AS INT) AS n_rules, CAST(count(DISTINCT channel) AS INT) AS n_channels,
        first(channel ORDER BY abnormality_indicator DESC, channel) AS peak_channel,
        max(abnormality_indicator) AS peak_indicator
    FROM stream_threshold_alerts JOIN observer_shifts USING (subject_id)
    WHERE shift_start <= ingest_time AND coalesce(ingest_time < shift_end, true)
    GROUP BY observer_id, subject_id, ingest_time
),
paged(observer_id, subject_id, page_time) AS (
    SELECT observer_id, subject_id, min(page_time) FROM due GROUP BY observer_id, subject_id
    UNION ALL
    SELECT observer_id, subject_id, min(due.page_time)
    FROM paged JOIN due USING (observer_id, subject_id)
    WHERE due.page_time >= paged.page_time + INTERVAL 60 SECOND
    GROUP BY observer_id, subject_id
)
SELECT * FROM due SEMI JOIN paged USING (observer_id, subject_id, page_time)
