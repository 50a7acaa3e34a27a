-- uses: minute_bars
WITH RECURSIVE remaining AS (
    SELECT token, count(*) AS bars, list(trade_count) AS counts, 0 AS rounds FROM minute_bars GROUP BY token
    UNION ALL
    SELECT token, bars, [n FOR n IN counts IF n * len(counts) <= 3 * total], rounds + 1
    FROM (SELECT *, list_sum(counts) AS total FROM remaining)
    WHERE list_max(counts) * len(counts) > 3 * total
)
SELECT token, bars, len(counts) AS calm_bars, list_avg(counts) AS calm_mean, rounds
FROM remaining
QUALIFY rounds = max(rounds) OVER (PARTITION BY token)
