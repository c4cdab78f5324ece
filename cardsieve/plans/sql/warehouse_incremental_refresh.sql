WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month, count(*) AS txns,
        count(*) FILTER (id IN (SELECT id FROM transaction_updates)) AS updated_txns,
        count(transaction_id) AS labelled_txns, count(*) FILTER (is_fraud) AS fraud_txns,
        coalesce(sum(amount::DECIMAL(12, 2)), 0)::DOUBLE AS net_amount
    FROM ${upsert_transactions} t LEFT JOIN ${merge_label_updates} l ON l.transaction_id = t.id
    GROUP BY month
)
SELECT *,
    ((2000000 * fraud_txns + labelled_txns) // (2 * nullif(labelled_txns, 0))) / 10000 AS fraud_rate_pct,
    (
        SELECT (2000000 * sum(fraud_txns) + sum(labelled_txns)) // (2 * nullif(sum(labelled_txns), 0))
            BETWEEN 1000 AND 2000
        FROM months
    ) IS TRUE AS passed
FROM months
