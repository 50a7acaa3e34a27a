WITH traded AS (
    SELECT DISTINCT session_date, feed_id, unnest([ref_a, ref_b]) AS id FROM raw_ticks WHERE msg_type = 'T'
), placed AS (
    SELECT DISTINCT session_date, feed_id, ref_a AS id, true AS seen FROM raw_ticks WHERE msg_type = 'N'
)
SELECT session_date, feed_id, count(*) AS traded_orders, count(*) - count(seen) AS unplaced_orders,
       unplaced_orders / traded_orders AS unplaced_share
FROM traded LEFT JOIN placed USING (session_date, feed_id, id)
WHERE id IS NOT NULL
GROUP BY session_date, feed_id
