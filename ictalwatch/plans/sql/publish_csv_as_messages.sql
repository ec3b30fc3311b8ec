-- uses: csv_long_samples
SELECT replay_id, line_no, channel, 'eeg-signal' AS topic,
    printf('{"subject": "%s", "ch": "%s"}', subject_id, channel) AS msg_key,
    printf('{"timestamp": %d.%06d, "v": %.6f}',
        epoch_us(instr_time) // 1000000, epoch_us(instr_time) % 1000000, voltage) AS msg_value
FROM csv_long_samples
