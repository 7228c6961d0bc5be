SELECT
    grouping(start_month) = 1 AS all_months, grouping(agent_name) = 1 AS all_agents, grouping(channel) = 1 AS all_channels,
    start_month, agent_name, channel,
    count(DISTINCT id) AS conversations, count(*) AS messages, count(DISTINCT directory_id) AS users
FROM (SELECT *, date_trunc('month', conversation_startdate)::DATE AS start_month FROM gold_rows WHERE change = 'stored')
GROUP BY CUBE (start_month, agent_name, channel)
HAVING messages > 0
