WITH turns AS (
    SELECT
        id, count(*) FILTER (WHERE role = 1) AS asked,
        max(message_index) FILTER (WHERE role = 0) > max(message_index) FILTER (WHERE role = 1) AS answered
    FROM conversation_messages
    GROUP BY id
), ended AS (
    SELECT agent_id, coalesce(asked, 0) AS user_messages, CASE
        WHEN recency NOT IN (SELECT recency FROM activity_rows) THEN 'empty'
        WHEN recency IN (SELECT recency FROM activity_rows WHERE (activity ->> '$.type') = 'handoff') THEN 'handoff'
        WHEN user_messages = 0 THEN 'silent'
        WHEN answered THEN 'answered'
        ELSE 'unanswered' END AS ending
    FROM conversation_rows LEFT JOIN turns USING (id)
)
SELECT
    agent_id, ending, count(*) AS conversations, sum(user_messages)::BIGINT AS user_messages,
    count(*) / sum(count(*)) OVER (PARTITION BY agent_id) AS agent_share
FROM ended
GROUP BY agent_id, ending
