-- uses: ticks, trading_sessions
SELECT session_date, feed_id, row_no, seq_no, msg_type, ref_a, ref_b, ref_c, price, qty, event_time
FROM ticks
WHERE msg_type IS DISTINCT FROM 'M' AND session_date IN (FROM trading_sessions)
  AND (event_time IS NULL OR event_time <= session_date + TIME '15:31:00')
