WITH weeks AS (
    SELECT greatest(floor(date_diff('day', t.date::DATE, u.decided_at::DATE) / 7), -1)::INTEGER AS delay_weeks,
        count(*) AS verdicts, count(*) FILTER (u.is_fraud) AS fraud_verdicts
    FROM latest_updates u JOIN txns t ON t.id = u.transaction_id
    WHERE t.date IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100.0::DOUBLE * sum(verdicts) OVER (ORDER BY delay_weeks) / sum(verdicts) OVER () AS settled_pct
FROM weeks
