WITH cells (column_name, spelling) AS (
    SELECT 'use_chip', use_chip FROM card_transactions
    UNION ALL SELECT 'merchant_city', merchant_city FROM card_transactions
    UNION ALL SELECT 'merchant_state', merchant_state FROM card_transactions
    UNION ALL SELECT 'zip', zip FROM card_transactions
)
SELECT column_name, spelling, count(*) AS row_count,
    first(spelling) OVER (
        PARTITION BY column_name, lower(regexp_replace(trim(spelling, ' '), '\.0$', '')) ORDER BY count(*) DESC, spelling
    ) AS usual_spelling
FROM cells
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
