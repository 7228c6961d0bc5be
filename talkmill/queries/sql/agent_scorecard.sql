WITH turns AS (
    SELECT
        *,
        CASE WHEN role = 0 AND lag(role) OVER in_order = 1 THEN sent_second - lag(sent_second) OVER in_order END AS wait
    FROM conversation_messages
    WHERE role IN (0, 1)
    WINDOW in_order AS (PARTITION BY id ORDER BY message_index)
), chats AS (
    SELECT
        c.agent_id,
        c.recency IN (SELECT recency FROM activity_rows WHERE (activity ->> '$.type') = 'handoff') AS handed_off,
        arg_max(role, message_index) = 1 AS left_waiting,
        arg_min(phrase, message_index) FILTER (WHERE role = 1 AND phrase <> '') AS question,
        list(directory_id) FILTER (WHERE role = 1) AS people,
        list(wait) FILTER (WHERE wait >= 0) AS waits
    FROM conversation_rows c LEFT JOIN turns USING (id)
    GROUP BY c.agent_id, c.recency
)
SELECT
    agent_id,
    count(*) AS conversations,
    count(*) FILTER (WHERE handed_off) / count(*) AS handoff_share,
    count(*) FILTER (WHERE left_waiting AND NOT handed_off) / count(*) AS unanswered_share,
    list_unique(flatten(list(people)))::BIGINT AS users,
    list_sort(flatten(list(waits)))[(sum(len(waits))::BIGINT + 1) // 2] AS median_wait,
    first(question ORDER BY asked DESC, question) AS top_question
FROM (SELECT *, count(question) OVER (PARTITION BY agent_id, question) AS asked FROM chats)
GROUP BY agent_id
