-- Raw ticks with their time, minute, token and side.
SELECT *,
       date_trunc('minute', event_time) AS minute,
       coalesce(msg_type = 'T' AND token IS NOT NULL AND ts_ns IS NOT NULL AND price > 0 AND qty > 0, false) AS priced
FROM (
    SELECT *,
           make_timestamp((ts_ns - (ts_ns % 1000 + 1000) % 1000) // 1000 + 315532800000000) AS event_time,
           TRY_CAST(regexp_extract(if(msg_type = 'T', ref_c, ref_b), '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT) AS token,
           CASE WHEN msg_type IS DISTINCT FROM 'T' AND ref_c IN ('B', 'S') THEN ref_c END AS side
    FROM raw_ticks
)
