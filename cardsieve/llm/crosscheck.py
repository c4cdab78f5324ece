"""Reference SQL queries for cross-checking corpus results on a second engine (DuckDB)."""

# Each source's size and target in `source_mix`. The excess from capped sources is redistributed iteratively.
SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sources AS (
    SELECT source,
        sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM documents GROUP BY source
), levels (step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (sum(source_size) - coalesce(sum(3 * source_size) FILTER (weight * level > 3 * source_size), 0))
            / sum(weight) FILTER (weight * level <= 3 * source_size)
        FROM sources
    )
    FROM levels WHERE step <= (SELECT count(*) FROM sources)
)
SELECT source, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sources
"""
