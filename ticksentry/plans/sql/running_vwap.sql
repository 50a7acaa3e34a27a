-- uses: ticks
SELECT session_date, feed_id, row_no, token, price, CAST(sum(qty) OVER so_far AS BIGINT) AS running_qty,
       CAST(sum(CAST(price AS HUGEINT) * qty) OVER so_far // sum(qty) OVER so_far AS BIGINT) AS running_vwap
FROM (SELECT DISTINCT * FROM ticks WHERE priced)
WINDOW so_far AS (PARTITION BY session_date, token ORDER BY ts_ns, feed_id, row_no)
