-- uses: stored_windows
WITH series AS (
    SELECT subject_id, channel, max(score) AS score FROM stored_windows WHERE score IS NOT NULL GROUP BY ALL
), covered AS (
    SELECT r.*, count(score) AS n_series, max(score) AS peak_score
    FROM alert_rules r
    LEFT JOIN series s ON coalesce(r.subject_id = s.subject_id, true) AND coalesce(r.channel = s.channel, true)
    GROUP BY ALL
)
SELECT rule_id,
    CASE WHEN threshold IS NULL OR isnan(threshold) THEN 'off'
         WHEN n_series = 0 THEN 'covers_nothing'
         WHEN CAST(peak_score AS DOUBLE) <= threshold THEN 'silent'
         ELSE 'firing' END AS status,
    n_series, peak_score,
    nullif(min(rule_id) OVER (PARTITION BY subject_id, channel, threshold), rule_id) AS same_as
FROM covered
