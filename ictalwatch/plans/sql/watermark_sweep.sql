-- uses: arrival_marks
WITH tried AS (
    SELECT epoch_ms(broker_time) AS own_ms, epoch_ms(mark) + 4000 AS latest_ms,
        unnest([0, 1, 2, 4, 8, 16, 32, 64]) AS watermark_s
    FROM arrival_marks
)
SELECT watermark_s,
    count(*) FILTER (own_ms < latest_ms - 1000 * watermark_s) AS n_late,
    count(*) FILTER ((own_ms // 4000 + 1) * 4000 <= latest_ms - 1000 * watermark_s) AS n_missing_a_window,
    count(*) FILTER ((own_ms // 4000 + 4) * 4000 <= latest_ms - 1000 * watermark_s) AS n_lost
FROM tried
GROUP BY watermark_s
