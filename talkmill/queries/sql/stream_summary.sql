SELECT
    conversation_startdate, agent_name, channel, count(DISTINCT id) AS conversations,
    count(DISTINCT (id, message_index)) AS messages, count(DISTINCT directory_id) AS users
FROM message_rows
WHERE change = 'stored'
GROUP BY ALL
