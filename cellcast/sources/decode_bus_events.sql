WITH m AS (
    SELECT
        topic, "partition", "offset", "key", published_at AT TIME ZONE 'UTC' AS published_at, headers,
        CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc
    FROM bus_messages
),
d AS (
    SELECT
        *,
        (list_filter(headers, lambda h: h.key = 'deadline_ms'))[1].value AS dl
    FROM m
    WHERE doc IS NOT NULL
)
SELECT
    topic, "partition", "offset", "key", published_at,
    CASE WHEN json_type(doc, '$.operation') = 'VARCHAR' THEN json_extract_string(doc, '$.operation') END AS operation,
    CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN json_extract_string(doc, '$.status') END AS status,
    CASE WHEN json_type(doc, '$.bucket') = 'VARCHAR' THEN json_extract_string(doc, '$.bucket') END AS bucket,
    coalesce(
        CASE WHEN json_type(doc, '$.object') = 'VARCHAR' THEN json_extract_string(doc, '$.object') END,
        CASE WHEN json_type(doc, '$.object_key') = 'VARCHAR' THEN json_extract_string(doc, '$.object_key') END
    ) AS object,
    CASE WHEN json_type(doc, '$.size') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.size') AS BIGINT) END AS size,
    CASE WHEN json_type(doc, '$.v') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.v') AS INTEGER) END AS v,
    CASE WHEN json_type(doc, '$.config_hash') = 'VARCHAR' THEN json_extract_string(doc, '$.config_hash') END AS config_hash,
    CASE WHEN json_type(doc, '$.identifier') = 'VARCHAR' THEN json_extract_string(doc, '$.identifier') END AS identifier,
    CASE WHEN json_type(doc, '$.experiment') = 'VARCHAR' THEN json_extract_string(doc, '$.experiment') END AS experiment,
    CASE WHEN json_type(doc, '$.run_name') = 'VARCHAR' THEN json_extract_string(doc, '$.run_name') END AS run_name,
    CASE WHEN json_type(doc, '$.run_id') = 'VARCHAR' THEN json_extract_string(doc, '$.run_id') END AS run_id,
    CASE WHEN json_type(doc, '$.prediction_hash') = 'VARCHAR' THEN json_extract_string(doc, '$.prediction_hash') END AS prediction_hash,
    CASE WHEN json_type(doc, '$.rows') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.rows') AS BIGINT) END AS "rows",
    CASE WHEN regexp_matches(decode(dl), '^[+-]?[0-9]+$') THEN TRY_CAST(decode(dl) AS BIGINT) END AS deadline_ms
FROM d
