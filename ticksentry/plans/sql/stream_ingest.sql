-- uses: ticks
SELECT session_date, feed_id, seq_no, msg_type, ref_a, ref_b, ref_c, price, qty, event_time
FROM ticks
WHERE msg_type IS DISTINCT FROM 'M'
