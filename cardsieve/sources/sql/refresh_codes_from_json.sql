SELECT mcc_code, description, source_doc_id
FROM (
    SELECT TRY_CAST(member.key AS BIGINT) AS mcc_code, member.value ->> '$' AS description,
        doc_id AS source_doc_id, member.id AS place
    FROM (SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS document FROM code_documents),
        LATERAL json_each(document) AS member
    WHERE json_type(document) = 'OBJECT' AND member.type = 'VARCHAR' AND regexp_full_match(member.key, '[0-9]{1,18}')
    UNION ALL
    SELECT mcc_code, description, NULL, NULL FROM mcc_codes
)
QUALIFY row_number() OVER (PARTITION BY mcc_code ORDER BY source_doc_id DESC NULLS LAST, place DESC) = 1
