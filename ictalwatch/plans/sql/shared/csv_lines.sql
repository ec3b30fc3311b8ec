-- Every line of every signal CSV file, with its first 24 fields as numbers where they are numbers.
-- uses: tape_files
WITH files AS (
    SELECT file_path, subject_id, tape, string_split(regexp_replace(content, '\n\z', ''), chr(10)) AS lines
    FROM csv_files JOIN tape_files USING (file_path)
    WHERE file_format = 'csv' AND content != ''
), numbered AS (
    SELECT file_path, subject_id, tape, generate_subscripts(lines, 1) AS line_no,
        string_split(unnest(lines), ',') AS fields
    FROM files
), parsed AS (
    SELECT *, list_transform(fields[1:24], lambda field: TRY_CAST(
        regexp_extract(field, '^[ \t\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t\r]*$', 1) AS DOUBLE)) AS numbers
    FROM numbered
)
SELECT file_path, subject_id, tape, line_no, len(fields) AS n_fields, numbers,
    line_no > 1 AND len(list_filter(numbers, lambda number: isfinite(number))) = 24 AS is_frame
FROM parsed
