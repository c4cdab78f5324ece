WITH links (link_name, value, is_known) AS (
    SELECT 'card_transactions.card_id', card_id, card_id IN (SELECT id FROM cards) FROM card_transactions
    UNION ALL
    SELECT 'card_transactions.client_id', client_id, client_id IN (SELECT id FROM card_users) FROM card_transactions
    UNION ALL
    SELECT 'cards.client_id', client_id, client_id IN (SELECT id FROM card_users) FROM cards
    UNION ALL
    SELECT 'card_transactions.mcc', mcc, mcc IN (SELECT mcc_code FROM mcc_codes) FROM card_transactions
    UNION ALL
    SELECT 'card_transactions.id', id, id IN (SELECT transaction_id FROM fraud_labels) FROM card_transactions
    UNION ALL
    SELECT 'fraud_labels.transaction_id', transaction_id, transaction_id IN (SELECT id FROM card_transactions)
    FROM fraud_labels
)
SELECT name AS link_name, count(link_name) AS total_rows, count(link_name) - count(value) AS null_rows,
    count(value) FILTER (NOT is_known) AS unmatched_rows, count(DISTINCT value) FILTER (NOT is_known) AS unmatched_keys
FROM unnest([
    'card_transactions.card_id', 'card_transactions.client_id', 'cards.client_id',
    'card_transactions.mcc', 'card_transactions.id', 'fraud_labels.transaction_id'
]) AS expected (name)
LEFT JOIN links ON link_name = name
GROUP BY name
