SELECT
    'conversationtranscript' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT _source_file) AS source_files, timezone('UTC', max(_ingested_at)) AS last_ingested_at
FROM conversationtranscript
UNION ALL
SELECT 'systemuser', count(*), count(DISTINCT id), count(DISTINCT _source_file), timezone('UTC', max(_ingested_at))
FROM systemuser
