SELECT
    id, timezone('UTC', conversationstarttime) AS conversationstarttime, bot_conversationtranscriptidname, versionnumber,
    length(content)::INT AS content_chars, _change_type, _commit_version, timezone('UTC', _commit_timestamp) AS _commit_timestamp
FROM transcript_changes
WHERE _commit_version > (SELECT coalesce(max(_commit_version), -1) FROM conversationtranscript)
    AND _commit_version <= (SELECT max(commit_version) FROM transcript_history WHERE committed_at < TIMESTAMPTZ '2025-04-20 00:00:00+00')
