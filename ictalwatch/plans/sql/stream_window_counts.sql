-- uses: windowed_samples
SELECT subject_id, channel, window_end, max(instr_time) AS instr_time,
    CAST(count(*) AS INT) AS num_datapoints, count(*) >= 3687 AS is_complete
FROM windowed_samples
GROUP BY subject_id, channel, window_end
