SELECT instr_time, ingest_time, subject_id, channel, abnormality_indicator, num_datapoints,
    count(*) OVER (PARTITION BY subject_id, channel, ingest_time) AS n_versions
FROM eeg_analysis
WHERE ingest_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id, channel, ingest_time
    ORDER BY num_datapoints DESC NULLS LAST, instr_time DESC, abnormality_indicator DESC NULLS LAST) = 1
