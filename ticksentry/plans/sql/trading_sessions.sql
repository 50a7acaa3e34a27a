-- The sessions on regular trading days.
-- uses: holiday_dates
SELECT DISTINCT session_date
FROM raw_ticks
WHERE isodow(session_date) <= 5 AND session_date NOT IN (SELECT holiday_date FROM holiday_dates)
