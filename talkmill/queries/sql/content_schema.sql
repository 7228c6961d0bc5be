WITH RECURSIVE nodes AS (
    SELECT recency, _commit_version, '$' AS json_path, document AS node FROM transcript_rows WHERE change = 'stored'
    UNION ALL
    SELECT
        recency, _commit_version,
        json_path || CASE json_type(node) WHEN 'ARRAY' THEN '[]' ELSE '.' || child.key END,
        coalesce(child.value, 'null'::JSON)
    FROM (SELECT * FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')), json_each(node) child
)
SELECT
    json_path,
    CASE
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(node))
    END AS json_kind,
    count(*) AS value_count, count(DISTINCT recency) AS transcript_rows,
    min(_commit_version) AS first_version, max(_commit_version) AS last_version
FROM nodes
WHERE json_path <> '$'
GROUP BY ALL
