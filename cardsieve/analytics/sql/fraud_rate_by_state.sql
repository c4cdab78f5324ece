SELECT
    merchant_state,
    count(*) AS total_txns,
    count(*) FILTER (is_fraud) AS fraud_txns,
    ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct
FROM pairs
WHERE merchant_state IS NOT NULL
GROUP BY merchant_state
HAVING count(*) >= 1000
ORDER BY fraud_rate_pct DESC, merchant_state
LIMIT 20
