-- Common table expressions that every cross-check statement can use.
WITH
money AS (
    SELECT text, TRY_CAST(bare AS DECIMAL(12, 2)) AS number
    FROM (
        SELECT text, regexp_replace(text, '[$, ]', '', 'g') AS bare
        FROM (
            SELECT amount AS text FROM card_transactions
            UNION SELECT amount FROM transaction_updates
            UNION SELECT credit_limit FROM cards
            UNION SELECT yearly_income FROM card_users
            UNION SELECT total_debt FROM card_users
        )
    )
    WHERE regexp_full_match(bare, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
),
-- Every delivered row, and every transaction once.
txn_rows AS (SELECT t.* REPLACE (number AS amount) FROM card_transactions t LEFT JOIN money ON text = t.amount),
txns AS (SELECT DISTINCT * FROM txn_rows),
update_rows AS (SELECT u.* REPLACE (number AS amount) FROM transaction_updates u LEFT JOIN money ON text = u.amount),
card_rows AS (SELECT c.* REPLACE (number AS credit_limit) FROM cards c LEFT JOIN money ON text = c.credit_limit),
user_rows AS (SELECT u.* REPLACE (number AS yearly_income) FROM card_users u LEFT JOIN money ON text = u.yearly_income),
-- Every transaction row with every one of its label rows.
pairs AS (SELECT t.*, l.is_fraud FROM txn_rows t JOIN fraud_labels l ON l.transaction_id = t.id),
-- Every transaction once; is_fraud is null without a label.
judged AS (
    SELECT t.*, v.is_fraud
    FROM txns t
    LEFT JOIN (
        SELECT transaction_id, bool_or(is_fraud IS TRUE) AS is_fraud FROM fraud_labels GROUP BY transaction_id
    ) v ON v.transaction_id = t.id
),
latest_updates AS (
    SELECT * FROM label_updates
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, update_id DESC) = 1
),
line_fields AS (
    SELECT *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),){12}') AS is_well_formed,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) AS f
    FROM transaction_lines
),
line_outcomes AS (
    SELECT *,
        CASE
            WHEN line_no = 1 THEN 'header'
            WHEN line = '' THEN 'blank'
            WHEN NOT is_well_formed THEN 'bad_shape'
            WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
            WHEN len(list_filter([f[3], f[4], f[7], f[11]], lambda n: NOT regexp_full_match(n, '[0-9]{1,18}'))) > 0
                THEN 'bad_number'
            WHEN f[2] IS DISTINCT FROM strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                THEN 'bad_date'
            WHEN NOT regexp_full_match(regexp_replace(f[5], '[$, ]', '', 'g'), '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                THEN 'bad_amount'
            ELSE 'loaded'
        END AS outcome
    FROM line_fields
)
