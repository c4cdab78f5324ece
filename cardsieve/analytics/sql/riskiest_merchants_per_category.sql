SELECT mcc, (row_number() OVER (PARTITION BY mcc ORDER BY bound DESC, merchant_id))::INTEGER AS risk_rank,
    merchant_id, n AS labelled_txns, k AS fraud_txns, bound AS rate_lower_bound
FROM (
    SELECT mcc, merchant_id, count(*) AS n, count(*) FILTER (is_fraud) AS k, 1.96::DOUBLE AS z,
        (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS bound
    FROM judged
    WHERE is_fraud IS NOT NULL AND mcc IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY mcc, merchant_id
)
WHERE k > 0
QUALIFY risk_rank <= 3
