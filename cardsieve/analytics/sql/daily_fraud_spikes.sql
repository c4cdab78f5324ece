WITH days AS (
    SELECT
        date::DATE AS txn_date,
        count(*) AS total_txns,
        count(*) FILTER (is_fraud) AS fraud_txns,
        ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct
    FROM pairs
    WHERE date IS NOT NULL
    GROUP BY 1
)
SELECT *, fraud_txns >= 3 AND fraud_txns::HUGEINT * baseline_txns > 3::HUGEINT * baseline_fraud * total_txns AS is_spike
FROM (
    SELECT d.*, coalesce(sum(b.total_txns), 0)::BIGINT AS baseline_txns,
        coalesce(sum(b.fraud_txns), 0)::BIGINT AS baseline_fraud
    FROM days d LEFT JOIN days b ON b.txn_date BETWEEN d.txn_date - 28 AND d.txn_date - 1
    GROUP BY ALL
)
