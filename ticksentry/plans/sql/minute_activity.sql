-- uses: ticks
SELECT session_date, bucket_start, token, trade_count, traded_qty,
       CAST((turnover - (turnover % divisor + divisor) % divisor) // divisor AS BIGINT) AS vwap, buy_orders, sell_orders
FROM (
    SELECT session_date, minute AS bucket_start, token,
           count(seq_no) FILTER (msg_type = 'T') AS trade_count,
           CAST(coalesce(sum(qty) FILTER (msg_type = 'T'), 0) AS BIGINT) AS traded_qty,
           nullif(traded_qty, 0) AS divisor,
           coalesce(sum(CAST(price AS HUGEINT) * qty) FILTER (msg_type = 'T'), 0) AS turnover,
           count(seq_no) FILTER (side = 'B') AS buy_orders,
           count(seq_no) FILTER (side = 'S') AS sell_orders
    FROM ticks
    WHERE token IS NOT NULL AND minute IS NOT NULL AND (msg_type = 'T' OR msg_type = 'N' AND side IS NOT NULL)
    GROUP BY session_date, minute, token
)
