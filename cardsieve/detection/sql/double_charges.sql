SELECT id, lag(id) OVER same AS previous_id, card_id, merchant_id, date, amount::DOUBLE AS amount
FROM txns
WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL AND date IS NOT NULL AND amount > 0 AND coalesce(errors, '') = ''
WINDOW same AS (PARTITION BY card_id, merchant_id, amount ORDER BY date, id)
QUALIFY date <= lag(date) OVER same + INTERVAL 10 MINUTE
