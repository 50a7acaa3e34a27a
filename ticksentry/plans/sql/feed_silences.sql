-- uses: trading_hour_ticks
SELECT *, (
    SELECT count(*)
    FROM trading_hour_ticks AS other
    WHERE other.session_date = gap.session_date AND other.feed_id <> gap.feed_id
      AND other.event_time > silence_start AND other.event_time < silence_end
) AS other_ticks
FROM (
    SELECT session_date, feed_id,
           lag(event_time) OVER (PARTITION BY session_date, feed_id ORDER BY event_time) AS silence_start,
           event_time AS silence_end, (epoch_us(event_time) - epoch_us(silence_start)) / 1e6 AS seconds
    FROM trading_hour_ticks
    QUALIFY seconds > 60
) AS gap
