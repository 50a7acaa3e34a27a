-- uses: ticks
SELECT token, session_date, max(event_time) AS last_time, last(price ORDER BY ts_ns, feed_id, row_no) AS last_price,
       count(*) AS day_trades, CAST(sum(qty) AS BIGINT) AS day_qty
FROM ticks
WHERE priced
GROUP BY token, session_date
QUALIFY session_date = max(session_date) OVER (PARTITION BY token)
