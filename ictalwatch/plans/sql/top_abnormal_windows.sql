-- uses: stored_windows
SELECT subject_id,
    CAST(row_number() OVER (PARTITION BY subject_id ORDER BY score DESC, ingest_time, channel) AS INT) AS score_rank,
    channel, ingest_time, score
FROM stored_windows
WHERE score IS NOT NULL
QUALIFY score_rank <= 10
