SELECT 'DUMP_' || strftime(session_date, '%Y%m%d') || '_07300' || feed_id || '.csv_Clean' AS file_name,
       row_number() OVER (PARTITION BY session_date, feed_id ORDER BY row_no) AS line_no,
       array_to_string([
           if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
           FOR field IN [seq_no::VARCHAR, msg_type, ref_a, ref_b, ref_c, price::VARCHAR, qty::VARCHAR, time_text]
       ], ',') AS line
FROM (
    SELECT *, (ts_ns % 1000000000 + 1000000000) % 1000000000 AS nanos,
           strftime(make_timestamp((ts_ns - nanos) // 1000 + 315532800000000), '%Y-%m-%d %H:%M:%S.')
               || lpad(nanos::VARCHAR, 9, '0') AS time_text
    FROM raw_ticks
)
WHERE msg_type IS DISTINCT FROM 'M'
