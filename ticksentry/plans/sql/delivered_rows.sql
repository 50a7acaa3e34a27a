-- The last sound line of each row number in each raw file.
-- uses: checked_raw_lines
SELECT row_no, hdr_1, hdr_2, hdr_3, seq_no, msg_type, ts_ns, ref_a, ref_b, ref_c, price, qty, session_date, feed_id
FROM checked_raw_lines
WHERE reason IS NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY session_date, feed_id, row_no)
