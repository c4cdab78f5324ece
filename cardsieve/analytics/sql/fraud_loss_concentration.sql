SELECT merchant_id, fraud_txns, loss::DOUBLE AS fraud_amount, row_number() OVER ranks AS loss_rank,
    100 * (sum(loss) OVER ranks)::DOUBLE / (sum(loss) OVER ())::DOUBLE AS cumulative_pct
FROM (
    SELECT merchant_id, count(*) AS fraud_txns, sum(amount) AS loss
    FROM judged
    WHERE is_fraud AND amount > 0 AND merchant_id IS NOT NULL
    GROUP BY merchant_id
)
WINDOW ranks AS (ORDER BY loss DESC, merchant_id)
