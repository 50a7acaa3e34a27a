-- uses: ticks
SELECT session_date, feed_id, row_no, token, event_time, price, qty,
       median(qty) OVER (PARTITION BY token) AS median_qty, qty / median_qty AS size_multiple
FROM (SELECT DISTINCT * FROM ticks WHERE priced)
QUALIFY count(*) OVER (PARTITION BY token) >= 30 AND qty >= 20 * median_qty
