SELECT u.id AS client_id,
    (SELECT count(*) FROM cards c WHERE c.client_id = u.id) AS card_count,
    count(t.id) AS txns,
    count(*) FILTER (t.is_fraud) AS fraud_txns,
    count(DISTINCT t.merchant_id) AS merchant_count,
    coalesce(sum(t.amount), 0)::DOUBLE AS net_amount,
    min(t.date) AS first_txn_at,
    max(t.date) AS last_txn_at,
    (
        SELECT mcc FROM txns x WHERE x.client_id = u.id AND mcc IS NOT NULL
        GROUP BY mcc ORDER BY count(*) DESC, mcc LIMIT 1
    ) AS top_mcc
FROM card_users u LEFT JOIN judged t ON t.client_id = u.id
GROUP BY u.id
