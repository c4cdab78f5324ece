SELECT
    grouping(txn_year, description, use_chip)::INTEGER AS rollup_level,
    txn_year,
    description AS merchant_category,
    use_chip,
    count(*) AS total_txns,
    count(*) FILTER (is_fraud) AS fraud_txns,
    ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct
FROM (SELECT *, year(date)::INTEGER AS txn_year FROM pairs LEFT JOIN mcc_codes ON mcc_code = mcc)
GROUP BY CUBE (txn_year, description, use_chip)
HAVING count(*) > 0
