WITH uses AS (
    SELECT t.*, c.client_id AS owner_id, has_chip, acct_open_date, expires
    FROM judged t JOIN cards c ON c.id = t.card_id
), breaches AS (
    SELECT 'before_opening' AS breach, is_fraud FROM uses WHERE date::DATE < acct_open_date
    UNION ALL SELECT 'after_expiry', is_fraud FROM uses WHERE date::DATE > expires
    UNION ALL SELECT 'not_the_owner', is_fraud FROM uses WHERE client_id <> owner_id
    UNION ALL SELECT 'card_has_no_chip', is_fraud FROM uses WHERE use_chip = 'chip' AND NOT has_chip
)
SELECT breach, count(*) AS txns, count(is_fraud) AS labelled_txns, count(*) FILTER (is_fraud) AS fraud_txns,
    ((2000000 * fraud_txns + labelled_txns) // (2 * nullif(labelled_txns, 0))) / 10000 AS fraud_rate_pct
FROM breaches
GROUP BY breach
