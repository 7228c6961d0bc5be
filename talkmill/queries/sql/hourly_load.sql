SELECT
    channel, isodow(conversation_part_starttime)::INT AS local_weekday, hour(conversation_part_starttime)::INT AS local_hour,
    count(*) FILTER (WHERE role = 1) AS user_messages, count(*) FILTER (WHERE role = 0) AS agent_messages,
    count(DISTINCT id) AS conversations
FROM conversation_messages
WHERE role IN (0, 1) AND sent IS NOT NULL
GROUP BY ALL
