-- uses: csv_lines
WITH samples AS (
    SELECT replay_id, line_no, subject_id,
        started_at + to_microseconds(CAST(round_even(numbers[1] * 1000000, 0) AS BIGINT)) AS instr_time,
        unnest(range(1, 24)) AS channel_no, unnest(numbers[2:24]) AS voltage
    FROM csv_lines JOIN tape_replays USING (subject_id, tape)
    WHERE is_frame
)
SELECT replay_id, line_no, subject_id, channel, instr_time, voltage FROM samples JOIN montage USING (channel_no)
