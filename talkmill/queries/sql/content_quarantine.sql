SELECT
    id, _source_file, _commit_version,
    CASE
        WHEN regexp_full_match(coalesce(content, ''), '[ \t\r\n]*') THEN 'no_content'
        WHEN document IS NULL THEN 'unreadable'
        WHEN recency NOT IN (SELECT recency FROM activity_rows) THEN 'no_activities'
        ELSE 'no_messages'
    END AS reason,
    content
FROM transcript_rows
WHERE change = 'stored' AND recency NOT IN (SELECT recency FROM message_rows)
