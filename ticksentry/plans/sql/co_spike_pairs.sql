-- uses: trade_spikes
WITH sized AS (
    SELECT session_date, bucket_start, token, count(*) OVER (PARTITION BY token) AS size FROM trade_spikes
)
SELECT a.token AS token_a, b.token AS token_b, count(*) AS shared_minutes,
       a.size + b.size - shared_minutes AS either_minutes, shared_minutes / either_minutes AS overlap
FROM sized AS a JOIN sized AS b USING (session_date, bucket_start)
WHERE a.token < b.token
GROUP BY a.token, b.token, a.size, b.size
HAVING shared_minutes >= 2 AND 10 * shared_minutes >= either_minutes
