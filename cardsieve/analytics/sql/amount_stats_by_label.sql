SELECT is_fraud, txns, sign(cents) * ((2 * abs(cents) + n) // (2 * nullif(n, 0))) / 100 AS avg_amount,
    sorted[(n + 1) // 2]::DOUBLE AS median_amount, sorted[n]::DOUBLE AS max_amount
FROM (
    SELECT is_fraud, count(*) AS txns, count(amount) AS n, sum((amount * 100)::BIGINT) AS cents,
        list(amount ORDER BY amount NULLS LAST) AS sorted
    FROM pairs
    GROUP BY is_fraud
)
