SELECT agent_id, row_number() OVER (PARTITION BY agent_id ORDER BY count(*) DESC, question)::INT AS place, question, count(*) AS conversations
FROM (SELECT id, agent_id, arg_min(phrase, message_index) AS question FROM conversation_messages WHERE role = 1 AND phrase <> '' GROUP BY ALL)
GROUP BY agent_id, question
QUALIFY place <= 10
