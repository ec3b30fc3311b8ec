-- uses: records
SELECT topic_partition, msg_offset, broker_time, reason, CAST(octet_length(msg_value) AS INT) AS value_bytes
FROM records
WHERE reason IS NOT NULL
