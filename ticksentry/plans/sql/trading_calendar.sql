-- uses: holiday_dates
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM raw_ticks
)
SELECT calendar_date, is_holiday, isodow(calendar_date) <= 5 AND NOT is_holiday AS trading_day,
       count(DISTINCT feed_id) AS feeds, count(feed_id) AS tick_rows
FROM (SELECT *, calendar_date IN (FROM holiday_dates) AS is_holiday FROM calendar)
LEFT JOIN raw_ticks ON session_date = calendar_date
GROUP BY ALL
