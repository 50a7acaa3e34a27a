-- uses: messages
WITH placements AS (
    SELECT session_date, feed_id, ref_a AS id, min(ts_ns) AS placed FROM messages WHERE msg_type = 'N' GROUP BY ALL
), classed AS (
    SELECT trade.*, CASE
        WHEN buy.placed > sell.placed OR buy.placed IS NULL AND sell.placed IS NOT NULL THEN 'buyer'
        WHEN sell.placed > buy.placed OR sell.placed IS NULL AND buy.placed IS NOT NULL THEN 'seller'
        ELSE 'unknown'
    END AS aggressor
    FROM (FROM messages WHERE priced) AS trade
    LEFT JOIN placements AS buy
        ON buy.session_date = trade.session_date AND buy.feed_id = trade.feed_id AND buy.id = trade.ref_a
    LEFT JOIN placements AS sell
        ON sell.session_date = trade.session_date AND sell.feed_id = trade.feed_id AND sell.id = trade.ref_b
)
SELECT session_date, minute AS bucket_start, token,
       CAST(sum(if(aggressor = 'buyer', qty, 0)) AS BIGINT) AS buyer_qty,
       CAST(sum(if(aggressor = 'seller', qty, 0)) AS BIGINT) AS seller_qty,
       CAST(sum(if(aggressor = 'unknown', qty, 0)) AS BIGINT) AS unknown_qty
FROM classed
GROUP BY ALL
