SELECT subject_id, date_trunc('hour', instr_time) AS hour_start, count(*) AS n_rows,
    count(abnormality_indicator) AS n_scored, count(*) FILTER (abnormality_indicator > 0.25) AS n_above,
    avg(abnormality_indicator) AS mean_indicator, max(abnormality_indicator) AS max_indicator
FROM (SELECT DISTINCT * FROM eeg_analysis)
GROUP BY subject_id, hour_start
