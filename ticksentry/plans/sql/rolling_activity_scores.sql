-- uses: ohlc_candles
SELECT session_date, bucket_start, token, trades, list_avg(history) AS history_mean,
       if(list_min(history) = list_max(history), 0, list_stddev_pop(history)) AS history_std,
       (trades - history_mean) / nullif(history_std, 0) AS z_score
FROM (
    SELECT *, list_resize(coalesce(list(trades) OVER half_hour, []), 30, 0) AS history
    FROM ohlc_candles
    WINDOW half_hour AS (
        PARTITION BY session_date, token ORDER BY bucket_start
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
