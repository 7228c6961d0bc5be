SELECT agent_name, id, min(conversation_part_starttime) AS first_time, max(conversation_part_starttime) AS last_time, count(*) AS messages
FROM gold_rows
WHERE change = 'stored'
GROUP BY ALL
