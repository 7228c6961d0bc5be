WITH counts AS (
    SELECT agent_id, directory_id, count(*) AS messages, count(DISTINCT id) AS conversations
    FROM conversation_messages
    WHERE role = 1 AND directory_id IS NOT NULL
    GROUP BY ALL
), names AS (
    SELECT directory_id, last(fullname ORDER BY recency) AS userfullname FROM ranked_users GROUP BY ALL
)
SELECT
    agent_id, row_number() OVER (PARTITION BY agent_id ORDER BY messages DESC, directory_id)::INT AS place,
    directory_id, userfullname, messages, conversations
FROM counts LEFT JOIN names USING (directory_id)
QUALIFY place <= 10
