SELECT session_date, feed_id, expired, count(*) AS rows_before, count(*) FILTER (NOT expired) AS rows_after
FROM (SELECT *, session_date < max(session_date) OVER () AS expired FROM raw_ticks)
GROUP BY ALL
