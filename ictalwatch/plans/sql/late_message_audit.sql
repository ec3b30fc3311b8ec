-- uses: arrival_marks
SELECT topic_partition, msg_offset, broker_time, epoch_ms(mark) - epoch_ms(broker_time) AS late_ms,
    CAST(len(list_filter([1, 2, 3, 4], lambda n: (epoch_ms(broker_time) // 4000 + n) * 4000 <= epoch_ms(mark))) AS INT)
        AS windows_missed
FROM arrival_marks
WHERE broker_time < mark
