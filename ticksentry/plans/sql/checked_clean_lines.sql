-- Clean lines, typed and decoded, with the reason why they are unsound.
-- uses: feed_file_lines
SELECT file_name, line_no, line, session_date, feed_id,
       integers[1] AS seq_no, fields[2] AS msg_type, fields[3] AS ref_a, fields[4] AS ref_b, fields[5] AS ref_c,
       integers[6] AS price, integers[7] AS qty,
       CASE WHEN fields[8] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
            THEN TRY_CAST(left(fields[8], 26) AS TIMESTAMP) END AS event_time,
       TRY_CAST(regexp_extract(if(msg_type = 'T', ref_c, ref_b), '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT) AS token,
       CASE WHEN msg_type IS DISTINCT FROM 'T' AND ref_c IN ('B', 'S') THEN ref_c END AS side,
       CASE
           WHEN fields[1] IS NOT NULL AND seq_no IS NULL THEN 'seq_no'
           WHEN fields[6] IS NOT NULL AND price IS NULL THEN 'price'
           WHEN fields[7] IS NOT NULL AND qty IS NULL THEN 'qty'
           WHEN fields[8] IS NOT NULL AND event_time IS NULL THEN 'event_time'
       END AS first_bad_field,
       CASE
           WHEN session_date IS NULL THEN 'stray_file'
           WHEN content = '' THEN 'blank'
           WHEN len(fields) <> 8 THEN 'field_count'
           WHEN first_bad_field = 'event_time' THEN 'bad_time'
           WHEN first_bad_field IS NOT NULL THEN 'bad_integer'
       END AS reason
FROM feed_file_lines
WHERE source = 'clean'
