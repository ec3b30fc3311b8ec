SELECT *, CAST(dense_rank() OVER (ORDER BY instr_time DESC) AS INT) AS recency
FROM eeg_analysis
WHERE channel = 'CZ-PZ' AND instr_time >= TIMESTAMP '2024-03-28' AND instr_time < TIMESTAMP '2024-03-29'
