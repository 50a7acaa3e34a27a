-- uses: checked_raw_lines
SELECT session_date, feed_id, line_no, seq_no, msg_type, ref_a, ref_b, ref_c, price, qty,
       make_timestamp((ts_ns - (ts_ns % 1000 + 1000) % 1000) // 1000 + 315532800000000) AS event_time
FROM checked_raw_lines
WHERE reason IS NULL AND msg_type IS DISTINCT FROM 'M'
