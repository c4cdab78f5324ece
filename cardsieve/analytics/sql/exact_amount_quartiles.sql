SELECT is_fraud, txns, sorted[(txns + 3) // 4] AS q1_amount, sorted[(txns + 1) // 2] AS median_amount,
    sorted[(3 * txns + 3) // 4] AS q3_amount
FROM (
    SELECT is_fraud, count(*) AS txns, list(amount::DOUBLE ORDER BY amount) AS sorted
    FROM pairs
    WHERE amount IS NOT NULL
    GROUP BY is_fraud
)
