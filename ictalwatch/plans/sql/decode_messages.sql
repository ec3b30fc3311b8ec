-- uses: records
SELECT topic_partition, msg_offset, broker_time AS ingest_time, subject_id, channel,
    make_timestamp(CAST(seconds * 1000000 AS BIGINT)) AS instr_time, voltage
FROM records
WHERE reason IS NULL
