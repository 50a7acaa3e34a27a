-- uses: ticks, trade_spikes
SELECT session_date, bucket_start, token,
       CAST(row_number() OVER (
           PARTITION BY session_date, bucket_start, token ORDER BY qty DESC, ts_ns, feed_id, row_no
       ) AS INTEGER) AS place,
       feed_id, row_no, event_time, price, qty, ref_a AS buy_order, ref_b AS sell_order
FROM trade_spikes
JOIN (SELECT DISTINCT *, minute AS bucket_start FROM ticks WHERE priced) USING (session_date, bucket_start, token)
WHERE is_alert
QUALIFY place <= 5
