-- The watermark that each record met in its partition.
SELECT topic_partition, msg_offset, broker_time,
    max(broker_time) OVER (PARTITION BY topic_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 4 SECOND AS mark
FROM eeg_messages
