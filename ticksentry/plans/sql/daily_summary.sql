-- uses: ticks
SELECT *, lag(close_price) OVER (PARTITION BY token ORDER BY session_date) AS previous_close,
       (close_price - previous_close) / previous_close AS price_change
FROM (
    SELECT session_date, token, symbol, first(price ORDER BY ts_ns, feed_id, row_no) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY ts_ns, feed_id, row_no) AS close_price,
           count(*) AS trades, CAST(sum(qty) AS BIGINT) AS traded_qty,
           CAST(sum(CAST(price AS HUGEINT) * qty) AS DECIMAL(38, 0)) AS turnover
    FROM ticks LEFT JOIN instruments USING (token)
    WHERE priced
    GROUP BY ALL
)
