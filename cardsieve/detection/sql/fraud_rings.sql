WITH RECURSIVE links AS (
    SELECT DISTINCT card_id, merchant_id
    FROM judged
    WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL
    WINDOW merchant AS (PARTITION BY merchant_id)
    QUALIFY is_fraud AND 100 * count(*) FILTER (is_fraud) OVER merchant >= count(is_fraud) OVER merchant
),
reachable (card_id, merchant_id) AS (
    SELECT * FROM links
    UNION
    SELECT r.card_id, onward.merchant_id
    FROM reachable r
    JOIN links via ON via.merchant_id = r.merchant_id
    JOIN links onward ON onward.card_id = via.card_id
)
SELECT r.card_id, min(l.card_id) AS ring_id, count(DISTINCT l.card_id) AS ring_cards,
    count(DISTINCT r.merchant_id) AS ring_merchants
FROM reachable r JOIN links l ON l.merchant_id = r.merchant_id
GROUP BY r.card_id
