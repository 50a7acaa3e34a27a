-- uses: ticks
SELECT session_date, feed_id, row_no, seq_no, msg_type, event_time, token, side,
       if(msg_type = 'T', NULL, ref_a) AS order_id,
       if(msg_type = 'T', ref_a, NULL) AS buy_order, if(msg_type = 'T', ref_b, NULL) AS sell_order, price, qty
FROM ticks
WHERE msg_type IS DISTINCT FROM 'M'
