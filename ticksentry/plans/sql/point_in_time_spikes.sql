-- uses: ticks, instrument_updates, baseline_updates, finite_baselines
WITH two_sided AS (
    SELECT session_date, minute AS bucket_start, token, count(seq_no) FILTER (msg_type = 'T') AS trade_count
    FROM ticks
    WHERE minute IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(msg_type = 'T') AND count(DISTINCT side) FILTER (msg_type = 'N') = 2
), named AS (
    SELECT two_sided.*, last(symbol ORDER BY turn NULLS FIRST) AS symbol
    FROM two_sided JOIN (FROM instruments UNION ALL BY NAME FROM instrument_updates) USING (token)
    WHERE updated_on IS NULL OR updated_on <= session_date
    GROUP BY ALL
)
SELECT named.*, CAST(floor(last(daily_trades ORDER BY turn NULLS FIRST) / 375) AS BIGINT) AS base_trades
FROM named JOIN (FROM finite_baselines UNION ALL BY NAME FROM baseline_updates) USING (symbol)
WHERE updated_on IS NULL OR updated_on <= session_date
GROUP BY session_date, bucket_start, token, trade_count, named.symbol
HAVING base_trades > 0 AND trade_count > 3 * base_trades
