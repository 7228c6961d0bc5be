WITH owners AS (
    SELECT * FROM (SELECT * FROM ranked_users QUALIFY recency = max(recency) OVER (PARTITION BY id))
    QUALIFY recency = max(recency) OVER (PARTITION BY directory_id)
)
SELECT
    m.id, message_index, agent_name, text, conversation_part_starttime, u.id AS userid,
    CASE role WHEN 0 THEN agent_name WHEN 1 THEN fullname END AS "from"
FROM conversation_messages m LEFT JOIN owners u USING (directory_id)
