-- uses: csv_lines
SELECT file_path, line_no, numbers[1] AS time_s, numbers[2] AS ch_1, numbers[3] AS ch_2, numbers[4] AS ch_3,
    numbers[5] AS ch_4, numbers[6] AS ch_5, numbers[7] AS ch_6, numbers[8] AS ch_7, numbers[9] AS ch_8,
    numbers[10] AS ch_9, numbers[11] AS ch_10, numbers[12] AS ch_11, numbers[13] AS ch_12, numbers[14] AS ch_13,
    numbers[15] AS ch_14, numbers[16] AS ch_15, numbers[17] AS ch_16, numbers[18] AS ch_17, numbers[19] AS ch_18,
    numbers[20] AS ch_19, numbers[21] AS ch_20, numbers[22] AS ch_21, numbers[23] AS ch_22, numbers[24] AS ch_23
FROM csv_lines
WHERE is_frame
