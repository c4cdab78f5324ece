SELECT decile, min(amount)::DOUBLE AS min_amount, max(amount)::DOUBLE AS max_amount,
    count(*) AS labelled_txns, count(*) FILTER (is_fraud) AS fraud_txns,
    ((2000000 * fraud_txns + labelled_txns) // (2 * labelled_txns)) / 10000 AS fraud_rate_pct
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM judged
    WHERE is_fraud IS NOT NULL AND amount IS NOT NULL
)
GROUP BY decile
