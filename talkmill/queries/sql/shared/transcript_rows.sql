-- Stored rows (change 'stored') and change rows, with readable content as `document`.
-- `recency` numbers them so that the greatest of any set is its current row.
SELECT
    * EXCLUDE (plain),
    CASE WHEN json_valid(plain) THEN CASE WHEN json_type(plain) = 'OBJECT' THEN plain::JSON END END AS document,
    timezone('UTC', conversationstarttime) AS started,
    timezone('UTC', conversationstarttime)::DATE AS conversation_startdate,
    bot_conversationtranscriptidname AS agent_name,
    bot_conversationtranscriptid AS agent_id,
    _commit_version > (SELECT coalesce(max(_commit_version), -1) FROM conversationtranscript) AS pending,
    row_number() OVER (
        ORDER BY versionnumber NULLS FIRST, _ingested_at, id, content NULLS FIRST,
            conversationstarttime NULLS FIRST, conversationtranscriptid NULLS FIRST,
            bot_conversationtranscriptidname NULLS FIRST, bot_conversationtranscriptid NULLS FIRST,
            _source_file, _commit_version, change
    ) AS recency
FROM (
    SELECT *, CASE WHEN content LIKE '"%"' THEN replace(content[2:-2], '""', '"') ELSE content END AS plain
    FROM (
        SELECT *, 'stored' AS change FROM conversationtranscript
        UNION ALL BY NAME
        SELECT * EXCLUDE (_change_type, _commit_timestamp), _change_type AS change FROM transcript_changes
    )
)
