SELECT merchant_id,
    count(DISTINCT card_id) FILTER (date >= onset - INTERVAL 30 DAY AND date < onset) AS victim_cards,
    count(DISTINCT card_id) AS all_cards,
    100 * victim_cards / all_cards AS victim_pct
FROM (
    SELECT *, min(date) FILTER (is_fraud) OVER (PARTITION BY card_id) AS onset
    FROM judged
    WHERE card_id IS NOT NULL AND date IS NOT NULL
)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING victim_cards >= 2
