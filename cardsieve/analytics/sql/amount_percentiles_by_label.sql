SELECT is_fraud, pct::INTEGER AS pct, txns, sorted[greatest(1, (pct * txns + 99) // 100)]::DOUBLE AS amount
FROM (
    SELECT is_fraud, count(*) AS txns, list(amount ORDER BY amount) AS sorted, unnest(range(101)) AS pct
    FROM pairs
    WHERE amount IS NOT NULL
    GROUP BY is_fraud
)
