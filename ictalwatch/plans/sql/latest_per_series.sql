SELECT *, CAST(row_number() OVER (PARTITION BY subject_id, channel ORDER BY instr_time DESC,
    ingest_time DESC NULLS LAST, num_datapoints DESC NULLS LAST, abnormality_indicator DESC NULLS LAST
) AS INT) AS recency
FROM (SELECT DISTINCT * FROM eeg_analysis)
QUALIFY recency <= 3
