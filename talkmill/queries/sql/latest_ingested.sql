SELECT
    table_name, row_number() OVER (PARTITION BY table_name ORDER BY loaded DESC, id, _source_file)::INT AS place,
    id, timezone('UTC', loaded) AS _ingested_at, _source_file
FROM (
    SELECT 'conversationtranscript' AS table_name, id, _ingested_at AS loaded, _source_file FROM conversationtranscript
    UNION ALL
    SELECT 'systemuser', id, _ingested_at, _source_file FROM systemuser
)
QUALIFY place <= 10
