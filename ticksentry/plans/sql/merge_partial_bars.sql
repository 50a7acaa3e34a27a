-- uses: minute_bars, ticks
WITH piece_sums AS (
    SELECT tick.session_date, minute AS bucket_start, token, tick.feed_id, mark.row_no AS mark,
           nullif(sum(qty), 0) AS qty, coalesce(sum(CAST(price AS HUGEINT) * qty), 0) AS turnover
    FROM (FROM ticks WHERE msg_type = 'T') AS tick
    ASOF LEFT JOIN (SELECT DISTINCT session_date, feed_id, row_no FROM feed_marks WHERE row_no IS NOT NULL) AS mark
        ON tick.session_date = mark.session_date AND tick.feed_id = mark.feed_id AND tick.row_no <= mark.row_no
    GROUP BY ALL
), merged AS (
    SELECT session_date, bucket_start, token, count(*) AS pieces, nullif(sum(qty), 0) AS divisor,
           coalesce(sum(turnover - (turnover % qty + qty) % qty), 0) AS weighted
    FROM piece_sums
    GROUP BY ALL
)
SELECT session_date, bucket_start, token, symbol, trade_count, traded_qty,
       CAST((weighted - (weighted % divisor + divisor) % divisor) // divisor AS BIGINT) AS merged_vwap,
       buy_orders, sell_orders, pieces
FROM minute_bars JOIN merged USING (session_date, bucket_start, token)
