SELECT subject_id, channel, ingest_time, instr_time, abnormality_indicator AS score
FROM eeg_analysis
WHERE ingest_time IS NOT NULL AND abnormality_indicator > 0.25
QUALIFY row_number() OVER (PARTITION BY subject_id, channel, ingest_time ORDER BY score DESC, instr_time DESC) = 1
