WITH cells (name, text) AS (
    SELECT 'amount', amount FROM card_transactions
    UNION ALL SELECT 'credit_limit', credit_limit FROM cards
    UNION ALL SELECT 'yearly_income', yearly_income FROM card_users
    UNION ALL SELECT 'total_debt', total_debt FROM card_users
)
SELECT table_name, column_name, count(name) - count(cells.text) AS missing_values, count(number) AS parsed_values,
    count(cells.text) - count(number) AS malformed_values,
    min(number)::DOUBLE AS min_value, max(number)::DOUBLE AS max_value, sum(number)::DOUBLE AS total_value
FROM (
    VALUES ('card_transactions', 'amount'), ('cards', 'credit_limit'),
        ('card_users', 'yearly_income'), ('card_users', 'total_debt')
) AS expected (table_name, column_name)
LEFT JOIN cells ON name = column_name
LEFT JOIN money ON money.text = cells.text
GROUP BY table_name, column_name
