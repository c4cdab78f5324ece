SELECT
    count(*) AS total_txns,
    count(*) FILTER (is_fraud) AS fraud_txns,
    ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct,
    0.1::DOUBLE AS low_pct,
    0.2::DOUBLE AS high_pct,
    (fraud_rate_pct BETWEEN low_pct AND high_pct) IS TRUE AS passed
FROM pairs
