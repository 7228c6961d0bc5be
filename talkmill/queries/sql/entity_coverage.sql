WITH exported AS (
    SELECT split_part(file_path, '/', 1) AS entity, strlen(body) AS size
    FROM export_files
    WHERE regexp_full_match(file_path, '[^/]+/[^/_.][^/]*\.csv')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, delivery_id DESC) = 1
)
SELECT entity, revision IS NOT NULL AS declared, count(size) AS data_files, coalesce(sum(size), 0)::BIGINT AS data_bytes
FROM exported
FULL JOIN (SELECT * FROM declared_entities WHERE revision = (SELECT max(revision) FROM export_manifest)) USING (entity)
GROUP BY ALL
