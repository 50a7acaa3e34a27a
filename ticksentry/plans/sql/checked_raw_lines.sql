-- Raw lines, typed, with the reason why they are unsound.
-- uses: feed_file_lines
SELECT file_name, line_no, line, session_date, feed_id,
       integers[1] AS row_no, fields[2] AS hdr_1, fields[3] AS hdr_2, fields[4] AS hdr_3, integers[5] AS seq_no,
       fields[6] AS msg_type, integers[7] AS ts_ns, fields[8] AS ref_a, fields[9] AS ref_b, fields[10] AS ref_c,
       integers[11] AS price, integers[12] AS qty,
       CASE
           WHEN fields[1] IS NOT NULL AND row_no IS NULL THEN 'row_no'
           WHEN fields[5] IS NOT NULL AND seq_no IS NULL THEN 'seq_no'
           WHEN fields[7] IS NOT NULL AND ts_ns IS NULL THEN 'ts_ns'
           WHEN fields[11] IS NOT NULL AND price IS NULL THEN 'price'
           WHEN fields[12] IS NOT NULL AND qty IS NULL THEN 'qty'
       END AS first_bad_integer,
       CASE
           WHEN session_date IS NULL THEN 'stray_file'
           WHEN content = '' THEN 'blank'
           WHEN len(fields) <> 12 THEN 'field_count'
           WHEN fields[1] IS NULL THEN 'no_row_no'
           WHEN first_bad_integer IS NOT NULL THEN 'bad_integer'
       END AS reason
FROM feed_file_lines
WHERE source = 'raw'
