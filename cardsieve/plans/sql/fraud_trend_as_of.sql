WITH known AS (
    SELECT * FROM label_updates
    WHERE decided_at < TIMESTAMP '2018-01-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, update_id DESC) = 1
), back_then AS (
    SELECT date, CASE WHEN k.update_id IS NULL THEN t.is_fraud ELSE k.is_fraud END AS is_fraud
    FROM judged t LEFT JOIN known k ON k.transaction_id = t.id
    WHERE date < TIMESTAMP '2018-01-01'
)
SELECT date_trunc('month', date)::DATE AS month, count(*) AS labelled_txns, count(*) FILTER (is_fraud) AS fraud_txns,
    ((2000000 * fraud_txns + labelled_txns) // (2 * nullif(labelled_txns, 0))) / 10000 AS fraud_rate_pct
FROM back_then
WHERE is_fraud IS NOT NULL
GROUP BY month
