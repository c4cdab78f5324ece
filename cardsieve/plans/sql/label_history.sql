WITH decided AS (
    SELECT * FROM label_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY transaction_id, decided_at)
),
changes AS (
    SELECT * FROM decided
    WINDOW updates AS (PARTITION BY transaction_id ORDER BY decided_at)
    QUALIFY row_number() OVER updates = 1 OR is_fraud IS DISTINCT FROM lag(is_fraud) OVER updates
)
SELECT transaction_id, (row_number() OVER versions)::INTEGER AS version_no, is_fraud, decided_at AS valid_from,
    lead(decided_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY transaction_id ORDER BY decided_at)
