SELECT
    agent_id, phrase AS question, count(*) AS exchanges, count(*) FILTER (WHERE failed) AS fallbacks,
    count(DISTINCT id) FILTER (WHERE failed) AS conversations, min(id) FILTER (WHERE failed) AS example_id
FROM (
    SELECT
        id, agent_id, role, phrase, lead(role) OVER turns AS next_role,
        regexp_matches(lead(phrase) OVER turns, '^(sorry, i did not follow|i have no answer)') AS failed
    FROM conversation_messages
    WHERE role IN (0, 1) AND phrase <> ''
    WINDOW turns AS (PARTITION BY id ORDER BY message_index)
)
WHERE role = 1 AND next_role = 0
GROUP BY agent_id, phrase
HAVING bool_or(failed)
