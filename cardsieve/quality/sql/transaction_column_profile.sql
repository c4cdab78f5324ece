WITH cells AS (
    SELECT name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM card_transactions) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_values,
    count(value) AS distinct_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
    CASE WHEN column_type = 'VARCHAR' THEN coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT END AS blank_values,
    CASE WHEN column_type = 'VARCHAR' THEN max(length(value))::INTEGER END AS max_length
FROM (DESCRIBE card_transactions) LEFT JOIN cells ON name = column_name
GROUP BY column_name, column_type
