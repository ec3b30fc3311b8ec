-- uses: stored_windows
WITH compared AS (
    SELECT *, CAST(count(*) OVER earlier AS INT) AS n_baseline, avg(score) OVER earlier AS baseline_mean,
        stddev_samp(score) OVER earlier AS baseline_stddev
    FROM stored_windows
    WHERE score IS NOT NULL
    WINDOW earlier AS (PARTITION BY subject_id, channel ORDER BY ingest_time
        RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 16 SECOND PRECEDING)
    QUALIFY n_baseline >= 10 AND min(score) OVER earlier < max(score) OVER earlier
)
SELECT *, (score - baseline_mean) / baseline_stddev AS z_score FROM compared WHERE z_score > 4
