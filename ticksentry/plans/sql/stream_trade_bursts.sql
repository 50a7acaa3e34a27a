-- uses: ticks
WITH marked AS (
    SELECT *, lag(event_time) OVER (PARTITION BY session_date, token ORDER BY event_time) AS previous,
           previous IS NULL OR event_time > previous + INTERVAL 10 SECOND AS starts
    FROM ticks
    WHERE priced AND CAST(event_time AS DATE) = session_date
), grouped AS (
    SELECT *, max(event_time) FILTER (starts) OVER (PARTITION BY session_date, token ORDER BY event_time) AS burst_start
    FROM marked
)
SELECT session_date, token, burst_start, max(event_time) AS burst_end, count(*) AS trades,
       CAST(sum(qty) AS BIGINT) AS traded_qty, min(price) AS low_price, max(price) AS high_price
FROM grouped
GROUP BY session_date, token, burst_start
HAVING trades >= 20
