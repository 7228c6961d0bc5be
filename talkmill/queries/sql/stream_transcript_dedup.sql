SELECT
    id, versionnumber, timezone('UTC', conversationstarttime) AS conversationstarttime,
    bot_conversationtranscriptid AS agent_id, length(content)::INT AS content_chars
FROM (SELECT DISTINCT * EXCLUDE (_ingested_at, _source_file, _commit_version) FROM conversationtranscript)
