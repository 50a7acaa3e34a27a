-- uses: instrument_updates
WITH dated AS (
    SELECT token, symbol, CAST(NULL AS DATE) AS valid_from FROM instruments
    UNION ALL
    SELECT token, arg_max(symbol, turn), updated_on FROM instrument_updates GROUP BY token, updated_on
), changes AS (
    FROM dated
    WINDOW life AS (PARTITION BY token ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER life = 1 OR symbol IS DISTINCT FROM lag(symbol) OVER life
)
SELECT token, CAST(row_number() OVER history AS INTEGER) AS version, symbol, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY token ORDER BY valid_from NULLS FIRST)
