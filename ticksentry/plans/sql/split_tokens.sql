-- uses: ticks
SELECT session_date, token, count(*) AS feeds, CAST(sum(on_feed) AS BIGINT) AS trades,
       first(feed_id ORDER BY on_feed DESC, feed_id) AS main_feed, max(on_feed) / sum(on_feed) AS main_share
FROM (SELECT session_date, token, feed_id, count(*) AS on_feed FROM ticks WHERE priced GROUP BY ALL)
GROUP BY ALL
HAVING feeds > 1
