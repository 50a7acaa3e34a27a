-- uses: ticks
WITH closes AS (
    SELECT session_date, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket, token,
           last(price ORDER BY ts_ns, feed_id, row_no) AS price
    FROM ticks WHERE priced GROUP BY ALL
), moves AS (
    SELECT token, ln(later.price / earlier.price) AS own,
           median(own) OVER (PARTITION BY session_date, later.bucket) AS market
    FROM closes AS later JOIN closes AS earlier USING (session_date, token)
    WHERE earlier.bucket = later.bucket - INTERVAL 5 MINUTE
)
SELECT token, count(*) AS observations,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM moves
GROUP BY token
HAVING observations >= 3
