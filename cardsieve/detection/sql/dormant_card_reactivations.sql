SELECT id, card_id, date, amount::DOUBLE AS amount,
    lag(date) OVER (PARTITION BY card_id ORDER BY date, id) AS last_used_at, is_fraud IS TRUE AS is_fraud
FROM judged
WHERE card_id IS NOT NULL AND date IS NOT NULL
QUALIFY date > last_used_at + INTERVAL 180 DAY
