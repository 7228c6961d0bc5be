WITH RECURSIVE parents AS (
    SELECT m.id, m.message_index, max(p.message_index) AS parent_index
    FROM conversation_messages m
    LEFT JOIN conversation_messages p ON p.id = m.id AND p.activity_id = m.reply_to AND p.message_index < m.message_index
    GROUP BY ALL
), threads AS (
    SELECT *, message_index AS root_index, 0 AS depth FROM parents WHERE parent_index IS NULL
    UNION ALL
    SELECT p.*, root_index, depth + 1 FROM parents p JOIN threads t ON t.id = p.id AND t.message_index = p.parent_index
)
SELECT * FROM threads
