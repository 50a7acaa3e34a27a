-- uses: checked_raw_lines, checked_clean_lines
SELECT source, file_name, session_date IS NOT NULL AS is_feed_file, session_date,
       CASE WHEN is_feed_file THEN any_value(feed_id) END AS feed_id, count(*) AS line_count,
       CASE WHEN is_feed_file THEN count(*) FILTER (reason IS NULL) END AS sound_lines
FROM (
    SELECT 'raw' AS source, * FROM checked_raw_lines
    UNION ALL BY NAME
    SELECT 'clean' AS source, * FROM checked_clean_lines
)
GROUP BY source, file_name, session_date
