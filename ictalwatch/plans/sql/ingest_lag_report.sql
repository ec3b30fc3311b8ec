-- uses: decode_messages
WITH lags AS (
    SELECT subject_id, make_timestamp(epoch_us(ingest_time) // 5000000 * 5000000) AS bucket_start,
        epoch_us(ingest_time) - epoch_us(instr_time) AS lag_us
    FROM decode_messages
), buckets AS (
    SELECT subject_id, bucket_start, count(*) AS n_samples, min(lag_us) AS min_lag_us,
        list(lag_us ORDER BY lag_us)[(count(*) + 1) // 2] AS median_lag_us, max(lag_us) AS max_lag_us
    FROM lags
    GROUP BY subject_id, bucket_start
)
SELECT this.*, this.median_lag_us - previous.median_lag_us AS slip_us
FROM buckets this
LEFT JOIN buckets previous
    ON previous.subject_id = this.subject_id AND previous.bucket_start = this.bucket_start - INTERVAL 5 SECOND
