-- Every broker record with its decoded fields, and the reason if it isn't a sample.
WITH texts AS (
    SELECT *, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text FROM eeg_messages
), objects AS (
    -- DuckDB also takes nan, inf and trailing commas for JSON, so those are looked for outside the strings.
    SELECT *,
        CASE WHEN try(json_type(key_text)) = 'OBJECT'
              AND NOT regexp_matches(regexp_replace(key_text, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]')
             THEN key_text END AS k,
        CASE WHEN try(json_type(value_text)) = 'OBJECT'
              AND NOT regexp_matches(regexp_replace(value_text, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]')
             THEN value_text END AS v
    FROM texts
), fields AS (
    SELECT *,
        CASE WHEN json_type(k, '$.subject') = 'VARCHAR' THEN k ->> '$.subject' END AS subject_id,
        CASE WHEN json_type(k, '$.ch') = 'VARCHAR' THEN k ->> '$.ch' END AS channel,
        CASE WHEN regexp_full_match(v ->> '$.timestamp', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(v ->> '$.timestamp' AS DECIMAL(38, 12)) END AS seconds,
        CASE WHEN regexp_full_match(v ->> '$.v', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(v ->> '$.v' AS FLOAT) END AS voltage
    FROM objects
)
SELECT topic_partition, msg_offset, broker_time, msg_value, subject_id, channel, seconds, voltage,
    CASE WHEN subject_id IS NULL OR channel IS NULL THEN 'bad_key'
         WHEN v IS NULL THEN 'bad_value'
         WHEN seconds IS NULL OR seconds < 0 OR seconds >= 4294967296 THEN 'bad_timestamp'
         WHEN voltage IS NULL OR NOT isfinite(voltage) THEN 'bad_voltage'
    END AS reason
FROM fields
