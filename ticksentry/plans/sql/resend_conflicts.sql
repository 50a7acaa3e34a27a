-- uses: messages
SELECT DISTINCT session_date, feed_id, seq_no, original.row_no AS first_row_no, again.row_no,
       concat_ws(
           ',',
           CASE WHEN original.msg_type IS DISTINCT FROM again.msg_type THEN 'msg_type' END,
           CASE WHEN original.ts_ns IS DISTINCT FROM again.ts_ns THEN 'ts_ns' END,
           CASE WHEN original.ref_a IS DISTINCT FROM again.ref_a THEN 'ref_a' END,
           CASE WHEN original.ref_b IS DISTINCT FROM again.ref_b THEN 'ref_b' END,
           CASE WHEN original.ref_c IS DISTINCT FROM again.ref_c THEN 'ref_c' END,
           CASE WHEN original.price IS DISTINCT FROM again.price THEN 'price' END,
           CASE WHEN original.qty IS DISTINCT FROM again.qty THEN 'qty' END
       ) AS changed_fields
FROM messages AS original
JOIN raw_ticks AS again USING (session_date, feed_id, seq_no)
WHERE changed_fields <> ''
