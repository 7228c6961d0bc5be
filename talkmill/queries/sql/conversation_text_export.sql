SELECT
    id, agent_id, conversation_startdate, count(*) AS messages,
    string_agg(CASE role WHEN 0 THEN 'agent: ' WHEN 1 THEN 'user: ' ELSE 'other: ' END || text, chr(10) ORDER BY message_index) AS transcript_text
FROM conversation_messages
WHERE text IS NOT NULL
GROUP BY ALL
