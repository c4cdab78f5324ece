SELECT id, card_id, place, lag(id) OVER card AS previous_id, lag(place) OVER card AS previous_place
FROM (SELECT *, upper(trim(merchant_state, ' ')) AS place FROM txns)
WHERE card_id IS NOT NULL AND date IS NOT NULL AND place <> ''
WINDOW card AS (PARTITION BY card_id ORDER BY date, id)
QUALIFY place <> previous_place AND date <= lag(date) OVER card + INTERVAL 60 MINUTE
