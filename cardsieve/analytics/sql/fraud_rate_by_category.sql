SELECT
    description AS merchant_category,
    count(*) AS total_txns,
    count(*) FILTER (is_fraud) AS fraud_txns,
    ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct
FROM pairs LEFT JOIN mcc_codes ON mcc_code = mcc
GROUP BY description
HAVING count(*) >= 1000
ORDER BY fraud_rate_pct DESC, merchant_category NULLS FIRST
LIMIT 20
