WITH described AS (
    SELECT mcc, use_chip, merchant_state, hour(date)::INTEGER AS hour_of_day, card_type, is_fraud,
        count(*) OVER () AS all_txns, count(*) FILTER (is_fraud) OVER () AS all_fraud
    FROM judged LEFT JOIN cards ON cards.id = card_id
    WHERE is_fraud IS NOT NULL
)
SELECT mcc, use_chip, merchant_state, hour_of_day, card_type,
    count(*) AS labelled_txns, count(*) FILTER (is_fraud) AS fraud_txns,
    (fraud_txns * max(all_txns)) / (labelled_txns * max(all_fraud)) AS lift
FROM described
GROUP BY CUBE (mcc, use_chip, merchant_state, hour_of_day, card_type)
HAVING bit_count(grouping(mcc, use_chip, merchant_state, hour_of_day, card_type)) BETWEEN 2 AND 4
    AND (mcc IS NOT NULL OR grouping(mcc) = 1)
    AND (use_chip IS NOT NULL OR grouping(use_chip) = 1)
    AND (merchant_state IS NOT NULL OR grouping(merchant_state) = 1)
    AND (hour_of_day IS NOT NULL OR grouping(hour_of_day) = 1)
    AND (card_type IS NOT NULL OR grouping(card_type) = 1)
    AND fraud_txns >= 3
    AND fraud_txns * max(all_txns) >= 2 * labelled_txns * max(all_fraud)
