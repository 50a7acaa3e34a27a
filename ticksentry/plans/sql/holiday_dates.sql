-- The days that the readable holiday entries name.
SELECT DISTINCT CAST(parsed AS DATE) AS holiday_date
FROM (
    SELECT CASE
        WHEN entry SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(entry, '%Y-%m-%d')
        WHEN entry SIMILAR TO '\d{8}' THEN try_strptime(entry, '%Y%m%d')
        WHEN entry SIMILAR TO '\d\d-[A-Za-z]{3}-\d{4}' THEN try_strptime(entry, '%d-%b-%Y')
        WHEN entry SIMILAR TO '[A-Za-z]+ \d\d?, \d{4}' THEN try_strptime(entry, '%B %d, %Y')
        WHEN entry SIMILAR TO '(0\d|1[0-2])/\d\d/\d{4}' THEN try_strptime(entry, '%m/%d/%Y')
        WHEN entry SIMILAR TO '\d\d/\d\d/\d{4}' THEN try_strptime(entry, '%d/%m/%Y')
    END AS parsed
    FROM (SELECT trim(holiday, ' ') AS entry FROM holidays)
)
WHERE parsed IS NOT NULL
