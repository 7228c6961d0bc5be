SELECT agent_id, row_number() OVER (PARTITION BY agent_id ORDER BY sha256(id))::INT AS place, id, count(*) OVER (PARTITION BY agent_id) AS eligible
FROM (SELECT DISTINCT agent_id, id FROM conversation_messages WHERE role = 1)
WHERE id NOT IN (SELECT transcript_id FROM transcript_reviews)
QUALIFY place <= 20
