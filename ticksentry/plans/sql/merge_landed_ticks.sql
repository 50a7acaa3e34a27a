-- uses: delivered_rows
WITH stored AS (SELECT DISTINCT * FROM raw_ticks), outcomes AS (
    SELECT *, 'unchanged' AS outcome FROM (FROM delivered_rows INTERSECT FROM stored)
    UNION ALL
    SELECT *, 'updated'
    FROM (FROM delivered_rows EXCEPT FROM stored) SEMI JOIN stored USING (session_date, feed_id, row_no)
    UNION ALL
    SELECT *, 'inserted' FROM delivered_rows ANTI JOIN stored USING (session_date, feed_id, row_no)
    UNION ALL
    SELECT *, NULL FROM stored ANTI JOIN delivered_rows USING (session_date, feed_id, row_no)
)
SELECT session_date, feed_id,
       count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) AS row_count, CAST(coalesce(sum(qty), 0) AS BIGINT) AS total_qty
FROM outcomes
GROUP BY ALL
