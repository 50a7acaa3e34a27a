-- uses: ticks
WITH placed AS (
    SELECT DISTINCT * FROM ticks WHERE msg_type = 'N' AND side IS NOT NULL AND price > 0 AND ts_ns IS NOT NULL
), trade AS (
    SELECT session_date, token, ts_ns, event_time AS last_trade_time, last(price ORDER BY feed_id, row_no) AS last_price
    FROM ticks WHERE priced GROUP BY ALL
)
SELECT placed.session_date, feed_id, row_no, placed.token, side, event_time, price, last_price, last_trade_time,
       (price - last_price) / last_price AS deviation
FROM placed
ASOF JOIN trade
    ON placed.session_date = trade.session_date AND placed.token = trade.token AND placed.ts_ns > trade.ts_ns
WHERE 20 * CAST(abs(price - last_price) AS HUGEINT) > last_price
