-- Every variant of the bars: trades, new buys and new sells are summed apart and then joined.
-- uses: bar_inputs
WITH bucketed AS (
    SELECT *, time_bucket(to_minutes(minutes), event_time) AS bucket_start FROM bar_inputs
), trades AS (
    SELECT variant, minutes, session_date, feed_id, bucket_start, token, count(seq_no) AS trade_count,
           CAST(coalesce(sum(qty), 0) AS BIGINT) AS traded_qty,
           coalesce(sum(CAST(price AS HUGEINT) * qty), 0) AS turnover
    FROM bucketed WHERE msg_type = 'T' GROUP BY ALL
), buys AS (
    SELECT variant, minutes, session_date, feed_id, bucket_start, token, count(seq_no) AS buy_orders
    FROM bucketed WHERE msg_type = 'N' AND side = 'B' GROUP BY ALL
), sells AS (
    SELECT variant, minutes, session_date, feed_id, bucket_start, token, count(seq_no) AS sell_orders
    FROM bucketed WHERE msg_type = 'N' AND side = 'S' GROUP BY ALL
)
SELECT variant, minutes, session_date, feed_id, bucket_start, token, symbol, trade_count, traded_qty,
       CAST((turnover - (turnover % divisor + divisor) % divisor) // divisor AS BIGINT) AS vwap, buy_orders, sell_orders
FROM (SELECT *, nullif(traded_qty, 0) AS divisor FROM trades)
NATURAL JOIN buys NATURAL JOIN sells NATURAL JOIN instruments
