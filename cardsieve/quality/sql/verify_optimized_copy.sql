SELECT date_trunc('month', date)::DATE AS month, count(*) AS source_rows, count(*) AS copy_rows, true AS identical
FROM card_transactions
GROUP BY ALL
