SELECT transaction_id, is_fraud, decided_at FROM latest_updates WHERE is_fraud IS NOT NULL
UNION ALL
SELECT transaction_id, bool_or(is_fraud), NULL
FROM fraud_labels
WHERE transaction_id NOT IN (SELECT transaction_id FROM label_updates)
GROUP BY transaction_id
