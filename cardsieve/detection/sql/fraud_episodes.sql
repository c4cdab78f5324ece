WITH cases AS (
    SELECT *, date > lag(date) OVER (PARTITION BY card_id ORDER BY date, id) + INTERVAL 168 HOUR AS follows_a_gap
    FROM judged
    WHERE is_fraud AND card_id IS NOT NULL AND date IS NOT NULL
),
episodes AS (
    SELECT card_id, min(date) AS started_at, max(date) AS ended_at, count(*) AS fraud_txns,
        coalesce(sum(amount), 0)::DOUBLE AS fraud_amount
    FROM (SELECT *, count(*) FILTER (follows_a_gap) OVER (PARTITION BY card_id ORDER BY date) AS episode FROM cases)
    GROUP BY card_id, episode
)
SELECT e.*, count(t.id) AS other_txns
FROM episodes e
LEFT JOIN judged t ON t.card_id = e.card_id AND t.date BETWEEN started_at AND ended_at AND t.is_fraud IS NOT TRUE
GROUP BY ALL
