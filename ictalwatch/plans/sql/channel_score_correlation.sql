-- uses: stored_windows
SELECT subject_id, a.channel AS channel_a, b.channel AS channel_b, count(*) AS n_common,
    CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score) THEN corr(a.score, b.score) END AS correlation
FROM stored_windows a JOIN stored_windows b USING (subject_id, ingest_time)
WHERE a.channel < b.channel AND a.score IS NOT NULL AND b.score IS NOT NULL
GROUP BY subject_id, a.channel, b.channel
HAVING count(*) >= 10
