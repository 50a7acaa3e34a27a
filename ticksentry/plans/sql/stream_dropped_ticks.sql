-- uses: late_tick_report
SELECT session_date, feed_id, ticks, late_ticks AS dropped_ticks FROM late_tick_report WHERE wait_seconds = 10
