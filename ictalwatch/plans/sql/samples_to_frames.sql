-- uses: stream_sample_archive
WITH instants AS (
    SELECT subject_id, instr_time, CAST(count(*) AS INT) AS n_channels,
        map(list(channel_no), list(voltage)) AS by_number
    FROM stream_sample_archive JOIN montage USING (channel)
    GROUP BY subject_id, instr_time
)
SELECT subject_id, instr_time, n_channels, list_transform(range(1, 24), lambda n: by_number[n]) AS voltages
FROM instants
