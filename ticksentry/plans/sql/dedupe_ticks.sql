-- uses: messages
SELECT session_date, feed_id, row_no, seq_no, msg_type, ts_ns, ref_a, ref_b, ref_c, price, qty, copies FROM messages
