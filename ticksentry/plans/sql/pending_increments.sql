-- uses: marked_ticks
SELECT row_no, hdr_1, hdr_2, hdr_3, seq_no, msg_type, ts_ns, ref_a, ref_b, ref_c, price, qty, session_date, feed_id
FROM marked_ticks
WHERE row_no > mark
