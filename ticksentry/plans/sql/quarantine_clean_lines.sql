-- uses: checked_clean_lines
SELECT file_name, line_no, line, reason, CASE WHEN reason LIKE 'bad%' THEN first_bad_field END AS bad_field
FROM checked_clean_lines
WHERE reason IS NOT NULL
