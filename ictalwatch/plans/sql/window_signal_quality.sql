-- uses: windowed_samples
WITH bounded AS (
    SELECT *, min(voltage) OVER whole AS low, max(voltage) OVER whole AS high
    FROM windowed_samples
    WINDOW whole AS (PARTITION BY subject_id, channel, window_end)
)
SELECT subject_id, channel, window_end, CAST(count(*) AS INT) AS num_datapoints,
    CAST(count(*) - count(DISTINCT instr_time) AS INT) AS n_repeats, low AS min_voltage, high AS max_voltage,
    CAST(count(*) FILTER (voltage IN (low, high)) AS INT) AS n_at_extremes, low = high AS is_flat,
    stddev_samp(CAST(voltage AS DOUBLE)) AS stddev_voltage
FROM bounded
GROUP BY subject_id, channel, window_end, low, high
