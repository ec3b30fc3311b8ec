-- uses: labelled_moments
WITH unwatched AS (
    SELECT *, lag(ingest_time) OVER (PARTITION BY subject_id ORDER BY ingest_time) AS previous_time
    FROM labelled_moments m
    WHERE NOT EXISTS (
        FROM observer_shifts s
        WHERE s.subject_id = m.subject_id AND shift_start <= ingest_time
          AND (shift_end IS NULL OR shift_end > ingest_time))
), numbered AS (
    SELECT *, count(*) FILTER (ingest_time > previous_time + INTERVAL 4 SECOND)
        OVER (PARTITION BY subject_id ORDER BY ingest_time) AS period
    FROM unwatched
)
SELECT subject_id, min(ingest_time) AS first_time, max(ingest_time) AS last_time, count(*) AS n_moments,
    count(*) FILTER (score > 0.25) AS n_alerting, max(score) AS peak_score
FROM numbered
GROUP BY subject_id, period
