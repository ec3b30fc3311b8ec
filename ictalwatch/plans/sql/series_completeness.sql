-- uses: compact_analysis_store
SELECT subject_id, channel, CAST(instr_time AS DATE) AS instr_date, count(*) AS n_windows,
    count(*) FILTER (num_datapoints < 3687) AS n_short,
    count(*) FILTER (num_datapoints BETWEEN 3687 AND 4096) AS n_complete,
    count(*) FILTER (num_datapoints > 4096) AS n_overfull,
    count(*) FILTER (num_datapoints IS NULL) AS n_unknown,
    count(abnormality_indicator) / count(*) AS scored_share
FROM compact_analysis_store
GROUP BY subject_id, channel, instr_date
