-- uses: tape_files, csv_lines
WITH followed AS (
    SELECT *, numbers[1] <= lag(numbers[1]) OVER (PARTITION BY file_path, is_frame ORDER BY line_no) AS stalls
    FROM csv_lines
)
SELECT file_path, CAST(coalesce(max(n_fields) FILTER (line_no = 1), 0) AS INT) AS header_fields,
    count(*) FILTER (is_frame) AS n_frames,
    count(*) FILTER (line_no > 1 AND NOT is_frame) AS n_bad_lines,
    count(*) FILTER (is_frame AND n_fields > 24) AS n_wide_frames,
    count(*) FILTER (is_frame AND stalls) AS n_time_breaks,
    max(numbers[1]) FILTER (is_frame) AS last_time_s,
    header_fields = arg_min(n_fields, line_no) FILTER (is_frame) AS header_matches
FROM tape_files LEFT JOIN followed USING (file_path)
WHERE file_format = 'csv'
GROUP BY file_path
