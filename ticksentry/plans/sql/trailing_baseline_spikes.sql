-- uses: minute_bars
WITH numbered AS (
    FROM minute_bars
    JOIN (SELECT session_date, rank() OVER (ORDER BY session_date) AS n FROM raw_ticks GROUP BY session_date)
        USING (session_date)
)
SELECT session_date, bucket_start, token, trade_count,
       count(*) OVER history AS history_bars, avg(trade_count) OVER history AS normal_trades
FROM numbered
WINDOW history AS (PARTITION BY token ORDER BY n RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY history_bars >= 3 AND normal_trades > 0 AND trade_count * history_bars > 3 * sum(trade_count) OVER history
