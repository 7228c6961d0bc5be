SELECT m.id, message_index, m.directory_id, u.id AS userid, fullname AS userfullname, timezone('UTC', modifiedon) AS name_since
FROM conversation_messages m
LEFT JOIN ranked_users u ON u.directory_id = m.directory_id AND timezone('UTC', modifiedon) <= sent
WHERE role = 1
QUALIFY row_number() OVER (PARTITION BY m.id, message_index ORDER BY modifiedon DESC, u.recency DESC) = 1
