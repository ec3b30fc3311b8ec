SELECT subject_id, channel, max(instr_time) AS last_seen,
    max(instr_time) FILTER (abnormality_indicator IS NOT NULL) AS last_score_time,
    last(abnormality_indicator ORDER BY instr_time, abnormality_indicator) FILTER (abnormality_indicator IS NOT NULL)
        AS last_score
FROM eeg_analysis
GROUP BY subject_id, channel
