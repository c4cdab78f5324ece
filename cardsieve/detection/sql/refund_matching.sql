SELECT r.id AS refund_id, r.amount::DOUBLE AS refund_amount, p.id AS purchase_id, p.date AS purchased_at
FROM txns r
LEFT JOIN txns p ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amount = -r.amount
    AND p.date BETWEEN r.date - INTERVAL 90 DAY AND r.date
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.date DESC, p.id DESC) = 1
