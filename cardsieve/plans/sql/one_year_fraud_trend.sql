SELECT
    date_trunc('month', date)::DATE AS month,
    count(*) AS total_txns,
    count(*) FILTER (is_fraud) AS fraud_txns,
    ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct,
    coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM pairs
WHERE year(date) = 2015
GROUP BY 1
