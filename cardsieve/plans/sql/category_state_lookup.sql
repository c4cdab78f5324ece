SELECT id, date, card_id, merchant_id, mcc, amount::DOUBLE AS amount, is_fraud
FROM judged JOIN mcc_codes ON mcc_code = mcc
WHERE merchant_state = 'ZK' AND description = 'Fuel Counters'
