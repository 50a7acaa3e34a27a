-- uses: messages, fills
WITH timed AS (
    SELECT *, ref_a AS order_id FROM messages WHERE ts_ns IS NOT NULL AND ref_a IS NOT NULL
), placed AS (
    SELECT session_date, feed_id, order_id, token, side, event_time AS placed_at, qty AS order_qty
    FROM timed
    WHERE msg_type = 'N' AND token IS NOT NULL AND side IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_date, feed_id, order_id ORDER BY ts_ns, row_no) = 1
), changed AS (
    SELECT session_date, feed_id, order_id,
           count(*) FILTER (msg_type = 'M') AS modifies, bool_or(msg_type = 'X') AS cancelled
    FROM timed GROUP BY ALL
), filled AS (
    SELECT session_date, feed_id, order_id,
           count(*) AS n, CAST(sum(qty) AS BIGINT) AS qty, min(event_time) AS first_fill_at
    FROM fills GROUP BY ALL
)
SELECT placed.*, modifies, coalesce(n, 0) AS fills, coalesce(qty, 0) AS filled_qty, first_fill_at,
       CASE WHEN cancelled THEN 'cancelled' WHEN n > 0 THEN 'traded' ELSE 'open' END AS outcome
FROM placed
JOIN changed USING (session_date, feed_id, order_id)
LEFT JOIN filled USING (session_date, feed_id, order_id)
