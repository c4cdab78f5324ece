SELECT *, (sum(fraud_txns) OVER (ORDER BY month NULLS FIRST))::BIGINT AS cumulative_fraud
FROM (
    SELECT
        date_trunc('month', date)::DATE AS month,
        count(*) AS total_txns,
        count(*) FILTER (is_fraud) AS fraud_txns,
        ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct
    FROM pairs
    GROUP BY 1
)
