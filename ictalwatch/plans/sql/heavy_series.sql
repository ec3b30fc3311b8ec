-- uses: decode_messages
SELECT subject_id, channel, count(*) AS est_samples
FROM decode_messages
GROUP BY subject_id, channel
HAVING 100 * count(*) >= (SELECT count(*) FROM decode_messages)
