-- uses: marked_ticks
SELECT session_date, feed_id, seq_no, msg_type, ref_a, ref_b, ref_c, price, qty, event_time
FROM marked_ticks
WHERE row_no > mark AND msg_type IS DISTINCT FROM 'M'
