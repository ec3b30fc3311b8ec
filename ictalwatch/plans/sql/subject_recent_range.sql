SELECT *, CAST(dense_rank() OVER (PARTITION BY subject_id ORDER BY instr_time DESC) AS INT) AS recency
FROM (SELECT DISTINCT * FROM eeg_analysis)
QUALIFY instr_time > max(instr_time) OVER (PARTITION BY subject_id) - INTERVAL 120 SECOND
