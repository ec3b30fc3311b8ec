-- Each sample once for each of its four windows on ingest time.
-- uses: decode_messages
SELECT *, make_timestamp((epoch_us(ingest_time) // 4000000 + unnest([1, 2, 3, 4])) * 4000000) AS window_end
FROM decode_messages
