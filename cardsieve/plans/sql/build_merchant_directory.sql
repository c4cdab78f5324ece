WITH sites AS (
    SELECT merchant_id, mcc, merchant_state, merchant_city, count(*) AS n, min(date) AS earliest, max(date) AS latest
    FROM txns
    WHERE merchant_id IS NOT NULL
    GROUP BY ALL
)
SELECT merchant_id, mcc, merchant_state, merchant_city, count(*) OVER own AS sites, (sum(n) OVER own)::BIGINT AS txns,
    min(earliest) OVER own AS first_txn_at, max(latest) OVER own AS last_txn_at
FROM sites
WINDOW own AS (PARTITION BY merchant_id)
QUALIFY row_number() OVER (
    PARTITION BY merchant_id ORDER BY n DESC, mcc NULLS FIRST, merchant_state NULLS FIRST, merchant_city NULLS FIRST
) = 1
