SELECT
    id, started AS conversation_starttime, conversation_startdate, bot_conversationtranscriptidname, bot_conversationtranscriptid,
    document ->> '$.locale' AS locale,
    document ->> '$.schemaVersion' AS schema_version,
    CASE WHEN json_type(document, '$.tags') = 'ARRAY' THEN json_extract_string(document, '$.tags[*]') END AS tags,
    CASE WHEN json_type(document, '$.activities') = 'ARRAY' THEN json_array_length(document, '$.activities')::INT END AS activity_count
FROM transcript_rows
WHERE change = 'stored'
