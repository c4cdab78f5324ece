SELECT date_trunc('month', date)::DATE AS month,
    count(was_fraud) AS labelled_before, count(*) FILTER (was_fraud) AS fraud_before,
    count(is_fraud) AS labelled_after, count(*) FILTER (is_fraud) AS fraud_after,
    ((2000000 * fraud_after + labelled_after) // (2 * nullif(labelled_after, 0))) / 10000 AS rate_after_pct
FROM (
    SELECT date, t.is_fraud AS was_fraud, CASE WHEN update_id IS NULL THEN t.is_fraud ELSE u.is_fraud END AS is_fraud
    FROM judged t LEFT JOIN latest_updates u ON transaction_id = id
)
GROUP BY 1
