SELECT *, (sum(est_txns) OVER (PARTITION BY txn_year))::BIGINT AS year_txns
FROM (
    SELECT year(date)::INTEGER AS txn_year, merchant_id, count(*) AS est_txns
    FROM card_transactions
    WHERE merchant_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
QUALIFY 200 * est_txns >= year_txns
