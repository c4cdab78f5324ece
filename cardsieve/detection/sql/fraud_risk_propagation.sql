WITH RECURSIVE uses AS (SELECT * FROM judged WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL),
seeds AS (SELECT DISTINCT card_id FROM uses WHERE is_fraud),
edges AS (
    SELECT *, count(*) OVER (PARTITION BY from_type, from_id) AS from_degree,
        CASE WHEN node_type = 'card' AND node_id IN (SELECT card_id FROM seeds)
            THEN 1 / (SELECT greatest(count(*), 1) FROM seeds) ELSE 0 END AS base
    FROM (
        SELECT 'card' AS node_type, card_id AS node_id, 'merchant' AS from_type, merchant_id AS from_id FROM uses
        UNION
        SELECT 'merchant', merchant_id, 'card', card_id FROM uses
    )
),
scores (step, node_type, node_id, risk) AS (
    SELECT DISTINCT 0, node_type, node_id, base::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, e.node_type, e.node_id, 0.15 * base + 0.85 * sum(risk / from_degree)
    FROM scores s JOIN edges e ON from_type = s.node_type AND from_id = s.node_id
    WHERE step < 10
    GROUP BY step, e.node_type, e.node_id, base
)
SELECT node_type, node_id, risk FROM scores WHERE step = 10
