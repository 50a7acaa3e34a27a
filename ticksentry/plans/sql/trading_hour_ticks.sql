-- The ticks between the open and the close, with the whole minutes since the open.
-- uses: ticks
SELECT *, date_diff('minute', session_date + TIME '09:15:00', minute) AS since_open
FROM ticks
WHERE event_time >= session_date + TIME '09:15:00' AND event_time < session_date + TIME '15:30:00'
