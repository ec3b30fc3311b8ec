-- uses: stored_windows
SELECT rule_id, w.subject_id, w.channel, ingest_time, threshold, score AS abnormality_indicator
FROM stored_windows w
JOIN alert_rules r ON CAST(score AS DOUBLE) > threshold
WHERE coalesce(r.subject_id = w.subject_id, true) AND coalesce(r.channel = w.channel, true)
