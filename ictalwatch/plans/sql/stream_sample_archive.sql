-- uses: decode_messages
SELECT subject_id, channel, instr_time, ingest_time, voltage
FROM decode_messages
QUALIFY row_number() OVER (
    PARTITION BY subject_id, channel, instr_time ORDER BY ingest_time, topic_partition, msg_offset) = 1
