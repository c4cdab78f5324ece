WITH runs AS (
    SELECT *, coalesce(errors, '') <> '' AS failed,
        count(*) FILTER (coalesce(errors, '') = '') OVER (
            PARTITION BY card_id ORDER BY date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS run_no
    FROM judged
    WHERE card_id IS NOT NULL AND date IS NOT NULL
)
SELECT s.id, s.card_id, count(*) AS failed_attempts, min(f.date) AS first_failed_at, s.is_fraud IS TRUE AS is_fraud
FROM runs s JOIN runs f ON f.card_id = s.card_id AND f.run_no = s.run_no
WHERE f.failed AND NOT s.failed AND f.date >= s.date - INTERVAL 30 MINUTE
GROUP BY s.id, s.card_id, s.is_fraud
HAVING count(*) >= 2
