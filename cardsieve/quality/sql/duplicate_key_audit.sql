SELECT id, count(*) FILTER (NOT is_label) AS txn_rows, count(*) FILTER (is_label) AS label_rows,
    greatest(txn_rows * label_rows - 1, 0) AS surplus_pairs, count(DISTINCT is_fraud) = 2 AS conflicting
FROM (
    SELECT transaction_id AS id, true AS is_label, is_fraud FROM fraud_labels
    UNION ALL
    SELECT id, false, NULL FROM card_transactions
)
GROUP BY id
HAVING txn_rows > 1 OR label_rows > 1
