-- uses: windowed_samples
SELECT subject_id, channel, window_end - INTERVAL 16 SECOND AS window_start, window_end,
    max(instr_time) AS instr_time, CAST(count(*) AS INT) AS num_datapoints, count(*) >= 3687 AS is_complete,
    list(voltage ORDER BY instr_time, topic_partition, msg_offset) AS voltages
FROM windowed_samples
GROUP BY subject_id, channel, window_end
