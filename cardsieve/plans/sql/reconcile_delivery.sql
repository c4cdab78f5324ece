SELECT id, CASE WHEN is_new THEN 'new' WHEN differences = '' THEN 'unchanged' ELSE 'changed' END AS status,
    CASE WHEN status = 'changed' THEN differences END AS changed_columns
FROM (
    SELECT u.id, t.id IS NULL AS is_new,
        concat_ws(',',
            CASE WHEN u.amount IS DISTINCT FROM t.amount THEN 'amount' END,
            CASE WHEN u.card_id IS DISTINCT FROM t.card_id THEN 'card_id' END,
            CASE WHEN u.client_id IS DISTINCT FROM t.client_id THEN 'client_id' END,
            CASE WHEN u.date IS DISTINCT FROM t.date THEN 'date' END,
            CASE WHEN u.errors IS DISTINCT FROM t.errors THEN 'errors' END,
            CASE WHEN u.mcc IS DISTINCT FROM t.mcc THEN 'mcc' END,
            CASE WHEN u.merchant_city IS DISTINCT FROM t.merchant_city THEN 'merchant_city' END,
            CASE WHEN u.merchant_id IS DISTINCT FROM t.merchant_id THEN 'merchant_id' END,
            CASE WHEN u.merchant_state IS DISTINCT FROM t.merchant_state THEN 'merchant_state' END,
            CASE WHEN u.use_chip IS DISTINCT FROM t.use_chip THEN 'use_chip' END,
            CASE WHEN u.zip IS DISTINCT FROM t.zip THEN 'zip' END
        ) AS differences
    FROM update_rows u LEFT JOIN txns t ON t.id = u.id
    QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY batch_no DESC, update_id DESC) = 1
)
