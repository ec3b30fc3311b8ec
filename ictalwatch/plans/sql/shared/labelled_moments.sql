-- Each subject's scored times, with the greatest score of all channels.
-- uses: labelled_windows
SELECT subject_id, ingest_time, is_positive, max(score) AS score
FROM labelled_windows
GROUP BY subject_id, ingest_time, is_positive
