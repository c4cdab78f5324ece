SELECT t.id, date, t.client_id, card_id, merchant_id, merchant_state, amount::DOUBLE AS amount,
    description AS merchant_category, card_brand, card_type, birth_year, yearly_income::DOUBLE AS yearly_income, is_fraud
FROM judged t
LEFT JOIN mcc_codes ON mcc_code = mcc
LEFT JOIN cards c ON c.id = card_id
LEFT JOIN user_rows u ON u.id = t.client_id
