-- The lines of update files that have as many fields as their header.
WITH split AS (
    SELECT file_name, line_no,
           regexp_extract(file_name, '^(instruments|baselines)_(\d{8})_([1-9]\d{0,8})\.csv$', ['list', 'day', 'n'])
               AS name,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(content, '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') || ',' AS content FROM master_lines)
    WHERE content SIMILAR TO '(("([^"]|"")*"|[^",][^,]*)?,)+'
)
SELECT body.name.list AS list, CAST(try_strptime(body.name.day, '%Y%m%d') AS DATE) AS updated_on,
       TRY_CAST(body.name.n AS BIGINT) AS file_no, body.line_no, body.fields, head.fields AS header,
       [title FOR title IN head.fields IF len([other FOR other IN head.fields IF other = title]) = 1] AS unique_titles
FROM split AS body
JOIN split AS head ON head.file_name = body.file_name AND head.line_no = 1
WHERE body.line_no > 1 AND len(body.fields) = len(head.fields) AND updated_on IS NOT NULL
