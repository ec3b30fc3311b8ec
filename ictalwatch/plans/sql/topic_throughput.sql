SELECT topic_partition, date_trunc('minute', broker_time) AS minute_start, count(*) AS n_records,
    CAST(sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0)) AS BIGINT) AS n_bytes,
    count(DISTINCT msg_key) AS n_keys, count(*) / sum(count(*)) OVER (PARTITION BY minute_start) AS load_share
FROM eeg_messages
GROUP BY topic_partition, minute_start
