WITH visits AS (
    SELECT id, agent_id, started, arg_min(directory_id, message_index) AS visitor
    FROM conversation_messages
    WHERE role = 1 AND directory_id IS NOT NULL AND agent_id IS NOT NULL AND started IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT visitor, lag(agent_id) OVER in_order AS from_agent_id, agent_id AS to_agent_id
    FROM visits
    WINDOW in_order AS (PARTITION BY visitor ORDER BY started, id)
    QUALIFY from_agent_id <> to_agent_id AND started <= lag(started) OVER in_order + INTERVAL 1 HOUR
)
SELECT from_agent_id, to_agent_id, count(*) AS switches, count(DISTINCT visitor) AS users FROM moves GROUP BY ALL
