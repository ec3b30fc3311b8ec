SELECT CAST(instr_time AS DATE) AS instr_date, subject_id, count(*) AS n_rows,
    count(abnormality_indicator) AS n_scored, count(DISTINCT channel) AS n_channels,
    CAST(coalesce(sum(num_datapoints), 0) AS BIGINT) AS total_datapoints,
    min(instr_time) AS first_time, max(instr_time) AS last_time
FROM eeg_analysis
GROUP BY instr_date, subject_id
