-- uses: stored_windows
WITH outages AS (
    SELECT subject_id, channel,
        lag(ingest_time) OVER (PARTITION BY subject_id, channel ORDER BY ingest_time) AS last_scored,
        ingest_time AS next_scored
    FROM stored_windows
    WHERE score IS NOT NULL
    QUALIFY next_scored > last_scored + INTERVAL 4 SECOND
)
SELECT o.subject_id, o.channel, last_scored, next_scored, count(*) FILTER (w.channel = o.channel) AS n_unscored,
    count(w.score) FILTER (w.channel != o.channel) > 0 AS others_scored
FROM outages o
LEFT JOIN stored_windows w
    ON w.subject_id = o.subject_id AND w.ingest_time > last_scored AND w.ingest_time < next_scored
GROUP BY o.subject_id, o.channel, last_scored, next_scored
