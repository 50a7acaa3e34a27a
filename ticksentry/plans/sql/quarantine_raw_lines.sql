-- uses: checked_raw_lines
SELECT file_name, line_no, line, reason, CASE WHEN reason = 'bad_integer' THEN first_bad_integer END AS bad_field
FROM checked_raw_lines
WHERE reason IS NOT NULL
