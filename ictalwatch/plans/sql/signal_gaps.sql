-- uses: decode_messages
WITH neighbours AS (
    SELECT subject_id, channel, instr_time AS gap_end,
        lag(instr_time) OVER (PARTITION BY subject_id, channel ORDER BY instr_time) AS gap_start
    FROM (SELECT DISTINCT subject_id, channel, instr_time FROM decode_messages)
), measured AS (
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / CAST(3906.25 AS DOUBLE) AS periods FROM neighbours
)
SELECT subject_id, channel, gap_start, gap_end, CAST(round(periods) AS BIGINT) - 1 AS missing_samples
FROM measured
WHERE periods > 1.5
