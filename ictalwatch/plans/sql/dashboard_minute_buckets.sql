-- uses: compact_analysis_store
SELECT subject_id, channel, date_trunc('minute', instr_time) AS minute_start, count(*) AS n_windows,
    count(abnormality_indicator) AS n_scored, min(abnormality_indicator) AS min_indicator,
    avg(abnormality_indicator) AS mean_indicator, max(abnormality_indicator) AS max_indicator
FROM compact_analysis_store
GROUP BY subject_id, channel, minute_start
