-- uses: checked_clean_lines
SELECT session_date, feed_id, line_no, seq_no, msg_type, ref_a, ref_b, ref_c, price, qty, event_time
FROM checked_clean_lines
WHERE reason IS NULL
