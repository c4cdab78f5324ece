SELECT y.txn_year, coalesce(total_txns, 0) AS total_txns, coalesce(fraud_txns, 0) AS fraud_txns, fraud_rate_pct,
    (fraud_rate_pct BETWEEN 0.1 AND 0.2) IS TRUE AS passed,
    CASE WHEN passed THEN n ELSE 0 END AS published_rows, n - published_rows AS held_rows
FROM (SELECT year(date)::INTEGER AS txn_year, count(*) AS n FROM card_transactions GROUP BY 1) y
LEFT JOIN (
    SELECT
        year(date) AS txn_year,
        count(*) AS total_txns,
        count(*) FILTER (is_fraud) AS fraud_txns,
        ((2000000 * fraud_txns + total_txns) // (2 * nullif(total_txns, 0))) / 10000 AS fraud_rate_pct
    FROM pairs
    GROUP BY 1
) r ON r.txn_year IS NOT DISTINCT FROM y.txn_year
