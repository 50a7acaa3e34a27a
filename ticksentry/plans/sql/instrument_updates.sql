-- The sound instrument updates, numbered in update order.
-- uses: update_lines
SELECT TRY_CAST(regexp_extract(fields[list_position(header, 'token')], '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT) AS token,
       fields[list_position(header, 'Symbol')] AS symbol,
       updated_on, row_number() OVER (ORDER BY updated_on, file_no, line_no) AS turn
FROM update_lines
WHERE list = 'instruments' AND list_has_all(unique_titles, ['token', 'Symbol']) AND token IS NOT NULL AND symbol <> ''
