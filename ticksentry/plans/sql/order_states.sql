-- Every state of every order, with the minute of the state that follows it.
-- uses: messages
SELECT session_date, feed_id, ref_a AS order_id, row_no, ts_ns, minute, msg_type, token, side, price, qty,
       lead(minute) OVER (PARTITION BY session_date, feed_id, ref_a ORDER BY ts_ns, row_no) AS next_minute
FROM messages
WHERE msg_type IN ('N', 'M', 'X') AND ref_a IS NOT NULL AND token IS NOT NULL AND side IS NOT NULL AND ts_ns IS NOT NULL
