-- uses: ticks
SELECT *, (buy_qty - sell_qty) / nullif(buy_qty + sell_qty, 0) AS imbalance,
       CAST(sum(buy_qty - sell_qty) OVER (PARTITION BY session_date, token ORDER BY bucket_start) AS BIGINT)
           AS running_net_qty
FROM (
    SELECT session_date, minute AS bucket_start, token,
           count(*) FILTER (side = 'B') AS buy_orders, count(*) FILTER (side = 'S') AS sell_orders,
           CAST(sum(if(side = 'B' AND qty > 0, qty, 0)) AS BIGINT) AS buy_qty,
           CAST(sum(if(side = 'S' AND qty > 0, qty, 0)) AS BIGINT) AS sell_qty
    FROM ticks
    WHERE msg_type = 'N' AND token IS NOT NULL AND minute IS NOT NULL AND side IS NOT NULL
    GROUP BY ALL
)
