-- uses: messages, order_states, fills
WITH traded AS (
    SELECT DISTINCT session_date, minute AS bucket_start, token FROM messages WHERE priced
), resting AS (
    SELECT traded.*, state.feed_id, state.order_id, side, price,
           any_value(state.qty) - coalesce(sum(fills.qty), 0) AS remaining
    FROM traded
    JOIN order_states AS state
        ON state.session_date = traded.session_date AND state.token = traded.token
       AND state.minute <= bucket_start AND coalesce(next_minute, 'infinity') > bucket_start
    LEFT JOIN fills
        ON fills.session_date = state.session_date AND fills.feed_id = state.feed_id AND fills.order_id = state.order_id
       AND (fills.ts_ns, fills.row_no) > (state.ts_ns, state.row_no) AND fills.minute <= bucket_start
    WHERE msg_type <> 'X' AND price > 0
    GROUP BY ALL
), levels AS (
    SELECT session_date, bucket_start, token, side, price, CAST(sum(remaining) AS BIGINT) AS qty
    FROM resting WHERE remaining > 0 GROUP BY ALL
)
SELECT session_date, bucket_start, token,
       max(price) FILTER (side = 'B') AS best_bid, arg_max(qty, price) FILTER (side = 'B') AS bid_qty,
       min(price) FILTER (side = 'S') AS best_ask, arg_min(qty, price) FILTER (side = 'S') AS ask_qty,
       best_ask - best_bid AS spread
FROM traded LEFT JOIN levels USING (session_date, bucket_start, token)
GROUP BY session_date, bucket_start, token
