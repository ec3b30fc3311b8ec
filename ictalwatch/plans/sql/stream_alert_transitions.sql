-- uses: stored_windows
WITH states AS (
    SELECT *, CASE WHEN score IS NULL THEN 'no_data' WHEN score > 0.25 THEN 'alerting' ELSE 'ok' END AS new_state
    FROM stored_windows
)
SELECT subject_id, channel, ingest_time,
    lag(new_state) OVER (PARTITION BY subject_id, channel ORDER BY ingest_time) AS old_state, new_state, score
FROM states
QUALIFY old_state IS DISTINCT FROM new_state
