-- uses: ticks
SELECT session_date, minute AS bucket_start, token,
       first(price ORDER BY ts_ns, feed_id, row_no) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts_ns, feed_id, row_no) AS close_price,
       count(*) AS trades, CAST(sum(qty) AS BIGINT) AS traded_qty,
       CAST(sum(CAST(price AS HUGEINT) * qty) // sum(qty) AS BIGINT) AS vwap
FROM ticks
WHERE priced
GROUP BY ALL
