WITH alerts AS (
    SELECT id, 'card_amount_outliers' AS rule FROM ${card_amount_outliers}
    UNION ALL SELECT id, 'double_charges' FROM ${double_charges}
    UNION ALL SELECT id, 'failed_attempt_runs' FROM ${failed_attempt_runs}
    UNION ALL SELECT id, 'rapid_state_changes' FROM ${rapid_state_changes}
),
cases AS (
    SELECT date::DATE AS case_date, card_id, list_sort(list_distinct(flatten(list(names)))) AS fired,
        count(*) AS flagged_txns, coalesce(sum(amount) FILTER (amount > 0), 0) AS at_risk,
        count(*) FILTER (is_fraud) AS fraud_txns
    FROM judged JOIN (SELECT id, list(rule) AS names FROM alerts GROUP BY id) USING (id)
    GROUP BY case_date, card_id
)
SELECT case_date, card_id,
    row_number() OVER (PARTITION BY case_date ORDER BY len(fired) DESC, at_risk DESC, card_id) AS queue_rank,
    array_to_string(fired, ',') AS rules, flagged_txns, at_risk::DOUBLE AS amount_at_risk, fraud_txns
FROM cases
