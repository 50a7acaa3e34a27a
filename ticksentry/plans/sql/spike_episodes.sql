-- uses: trade_spikes
WITH marked AS (
    SELECT *, lag(bucket_start) OVER (PARTITION BY session_date, token ORDER BY bucket_start)
              IS DISTINCT FROM bucket_start - INTERVAL 1 MINUTE AS starts
    FROM trade_spikes
), grouped AS (
    SELECT *, max(bucket_start) FILTER (starts) OVER (PARTITION BY session_date, token ORDER BY bucket_start)
              AS episode_start
    FROM marked
)
SELECT session_date, token, episode_start, max(bucket_start) + INTERVAL 1 MINUTE AS episode_end,
       count(*) AS spikes, count(*) FILTER (is_alert) AS alerts,
       CAST(sum(trade_count) AS BIGINT) AS trade_count, CAST(sum(traded_qty) AS BIGINT) AS traded_qty,
       first(bucket_start ORDER BY grouped.trade_count DESC, bucket_start) AS peak_minute
FROM grouped
GROUP BY session_date, token, episode_start
