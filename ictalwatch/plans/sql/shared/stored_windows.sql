-- Each stored window once, with its greatest indicator.
SELECT subject_id, channel, ingest_time, max(abnormality_indicator) AS score
FROM eeg_analysis
WHERE ingest_time IS NOT NULL
GROUP BY subject_id, channel, ingest_time
