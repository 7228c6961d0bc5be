SELECT
    conversation_startdate, agent_name, channel,
    count(DISTINCT id) AS conversations, count(*) AS messages, count(DISTINCT directory_id) AS users
FROM gold_rows
WHERE change = 'stored'
GROUP BY ALL
