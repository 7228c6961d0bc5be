WITH RECURSIVE people AS (
    SELECT id, parentsystemuserid, coalesce(own, 0) AS own
    FROM ranked_users
    LEFT JOIN (SELECT directory_id, count(*) AS own FROM conversation_messages WHERE role = 1 GROUP BY ALL) USING (directory_id)
    QUALIFY recency = max(recency) OVER (PARTITION BY id)
), teams AS (
    SELECT id AS userid, id AS member FROM people
    UNION
    SELECT userid, id FROM teams JOIN people ON parentsystemuserid = member
)
SELECT userid, count(*) AS team_size, count(*) FILTER (WHERE own > 0) AS active_members, sum(own)::BIGINT AS team_messages
FROM teams JOIN people ON id = member
GROUP BY ALL
