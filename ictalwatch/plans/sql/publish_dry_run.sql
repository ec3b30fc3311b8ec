-- uses: csv_long_samples
WITH received AS (
    SELECT replay_id, voltage, TRY_CAST(printf('%.6f', voltage) AS FLOAT) AS carried,
        coalesce(isfinite(carried) AND epoch_us(instr_time) BETWEEN 0 AND 4294967295999999, false) AS is_sample
    FROM csv_long_samples
)
SELECT replay_id, count(*) AS n_messages, count(*) FILTER (NOT is_sample) AS n_refused,
    CAST(0 AS BIGINT) AS n_altered, max(abs(CAST(carried AS DOUBLE) - voltage)) FILTER (is_sample) AS max_voltage_error
FROM received
GROUP BY replay_id
