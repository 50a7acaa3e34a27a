-- The lines of raw and clean files, split into fields; the session is null for strays.
SELECT source, file_name, line_no, line, content, fields,
       [TRY_CAST(regexp_extract(field, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) FOR field IN fields] AS integers,
       CAST(try_strptime(name.day, '%Y%m%d') AS DATE) AS session_date,
       TRY_CAST(name.feed AS BIGINT) AS feed_id
FROM (
    SELECT *, regexp_replace(line, '\r$', '') AS content,
           [nullif(field, '') FOR field IN string_split(content, ',')] AS fields
    FROM (
        SELECT 'raw' AS source, *,
               regexp_extract(file_name, '^DUMP_(\d{8})_07300([1-9]\d{0,8})\.csv$', ['day', 'feed']) AS name
        FROM raw_lines
        UNION ALL
        SELECT 'clean', *, regexp_extract(file_name, '^DUMP_(\d{8})_07300([1-9]\d{0,8})\.csv_Clean$', ['day', 'feed'])
        FROM clean_lines
    )
)
