-- uses: messages
SELECT session_date, token,
       count(*) FILTER (msg_type = 'N') AS new_orders, count(*) FILTER (msg_type = 'M') AS modifies,
       count(*) FILTER (msg_type = 'X') AS cancels, count(*) FILTER (msg_type = 'T') AS trades,
       count(*) FILTER (msg_type = 'N' AND cancel_follows) AS quick_cancels,
       quick_cancels / nullif(new_orders, 0) AS quick_share,
       (new_orders + modifies + cancels) / nullif(trades, 0) AS order_to_trade
FROM (
    SELECT *, EXISTS (
        FROM messages AS cancel
        WHERE cancel.msg_type = 'X' AND cancel.session_date = tick.session_date AND cancel.feed_id = tick.feed_id
          AND cancel.token = tick.token AND cancel.ref_a = tick.ref_a
          AND cancel.ts_ns BETWEEN tick.ts_ns AND tick.ts_ns + 1000000000
    ) AS cancel_follows
    FROM messages AS tick
    WHERE token IS NOT NULL AND ts_ns IS NOT NULL
)
GROUP BY session_date, token
HAVING new_orders > 0
