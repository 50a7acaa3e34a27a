-- uses: minute_bars, finite_baselines
WITH timed AS (
    SELECT *, date_diff('minute', session_date + TIME '09:15:00', bucket_start) AS since_open FROM minute_bars
), shared AS (
    SELECT *, sum(trade_count) OVER (PARTITION BY since_open // 15) / nullif(sum(trade_count) OVER (), 0) AS share
    FROM timed
    WHERE since_open BETWEEN 0 AND 374
)
SELECT session_date, bucket_start, token, trade_count, daily_trades * share / 15 AS expected_trades,
       trade_count > 3 * floor(daily_trades / 375) AS flat_spike
FROM shared JOIN finite_baselines USING (symbol)
WHERE daily_trades >= 375 AND trade_count > 3 * expected_trades
