SELECT TRY_CAST(f[1] AS BIGINT) AS id, TRY_CAST(f[2] AS TIMESTAMP) AS date, TRY_CAST(f[3] AS BIGINT) AS client_id,
    TRY_CAST(f[4] AS BIGINT) AS card_id,
    TRY_CAST(regexp_replace(f[5], '[$, ]', '', 'g') AS DECIMAL(12, 2))::DOUBLE AS amount, f[6] AS use_chip,
    TRY_CAST(f[7] AS BIGINT) AS merchant_id, f[8] AS merchant_city, f[9] AS merchant_state, f[10] AS zip,
    TRY_CAST(f[11] AS BIGINT) AS mcc, f[12] AS errors
FROM line_outcomes
WHERE outcome = 'loaded'
