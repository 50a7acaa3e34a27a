-- uses: ticks, minute_bars, scaled_baselines, trade_spikes
WITH traded AS (
    SELECT session_date, count(DISTINCT side) FILTER (msg_type = 'N') AS sides
    FROM ticks
    WHERE token IS NOT NULL AND minute IS NOT NULL
    GROUP BY session_date, minute, token
    HAVING bool_or(msg_type = 'T')
), normed AS (
    FROM minute_bars JOIN scaled_baselines USING (symbol) WHERE minutes = 1
)
SELECT day AS session_date,
       (SELECT count(*) FROM traded WHERE session_date = day) AS traded,
       (SELECT count(*) FROM traded WHERE session_date = day AND sides = 2) AS two_sided,
       (SELECT count(*) FROM minute_bars WHERE session_date = day) AS bars,
       (SELECT count(*) FROM normed WHERE session_date = day) AS with_baseline,
       (SELECT count(*) FROM normed WHERE session_date = day AND trade_count > 2 * base_trades) AS basic_spikes,
       (SELECT count(*) FROM trade_spikes WHERE session_date = day) AS spikes,
       (SELECT count(*) FROM trade_spikes WHERE session_date = day AND is_alert) AS alerts
FROM (SELECT DISTINCT session_date AS day FROM raw_ticks)
