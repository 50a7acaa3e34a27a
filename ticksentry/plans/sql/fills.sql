-- Each priced trade once for every order that it names.
-- uses: messages
SELECT session_date, feed_id, row_no, ts_ns, event_time, minute, qty, unnest(list_distinct([ref_a, ref_b])) AS order_id
FROM messages
WHERE priced
