SELECT doc_id, TRY_CAST(member.key AS BIGINT) AS transaction_id,
    CASE lower(trim(member.value ->> '$', ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_fraud
FROM (SELECT doc_id, (CASE WHEN json_valid(body) THEN body END) -> '$.target' AS target FROM label_documents),
    LATERAL json_each(target) AS member
WHERE json_type(target) = 'OBJECT' AND regexp_full_match(member.key, '[0-9]{1,18}')
