WITH windows AS (
    SELECT shift_id, observer_id, subject_id, channel, ingest_time, max(abnormality_indicator) AS score
    FROM observer_shifts JOIN eeg_analysis USING (subject_id)
    WHERE instr_time >= shift_start AND coalesce(instr_time < shift_end, true) AND ingest_time IS NOT NULL
    GROUP BY ALL
)
SELECT shift_id, observer_id, subject_id, channel, count(*) AS n_windows, count(score) AS n_scored,
    count(*) FILTER (score > 0.25) AS n_alerts, max(score) AS peak_score,
    first(ingest_time ORDER BY score DESC, ingest_time) FILTER (score IS NOT NULL) AS peak_time,
    first(score ORDER BY ingest_time DESC) FILTER (score IS NOT NULL) AS last_score,
    max(ingest_time) FILTER (score IS NOT NULL) AS last_time
FROM windows
GROUP BY ALL
