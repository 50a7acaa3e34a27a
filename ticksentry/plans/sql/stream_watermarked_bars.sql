-- uses: minute_bars, ticks
SELECT * FROM minute_bars
WHERE bucket_start < ALL (SELECT max(minute) FROM ticks WHERE msg_type IS DISTINCT FROM 'M' GROUP BY feed_id)
