SELECT date_trunc('month', date)::DATE AS month, count(*) AS txns, count(transaction_id) AS labelled_txns,
    count(*) - labelled_txns AS unlabelled_txns,
    ((2000000 * labelled_txns + count(*)) // (2 * count(*))) / 10000 AS coverage_pct
FROM card_transactions LEFT JOIN (SELECT DISTINCT transaction_id FROM fraud_labels) ON transaction_id = id
GROUP BY 1
