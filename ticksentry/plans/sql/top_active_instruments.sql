-- uses: ticks
SELECT session_date, bucket_start, CAST(row_number() OVER (bucket ORDER BY turnover DESC, token) AS INTEGER) AS place,
       token, symbol, trades, turnover,
       CAST(turnover AS DOUBLE) / CAST(sum(turnover) OVER bucket AS DOUBLE) AS turnover_share
FROM (
    SELECT session_date, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket_start, token, symbol, count(*) AS trades,
           CAST(sum(CAST(price AS HUGEINT) * qty) AS DECIMAL(38, 0)) AS turnover
    FROM ticks JOIN instruments USING (token)
    WHERE priced
    GROUP BY ALL
)
WINDOW bucket AS (PARTITION BY session_date, bucket_start)
QUALIFY place <= 10
