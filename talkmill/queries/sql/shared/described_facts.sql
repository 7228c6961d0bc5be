-- The star schema's facts with their dimensions' values. The keys are left out, as any will do.
WITH loaded AS (SELECT * FROM transcript_rows WHERE change = 'stored' OR (change = 'insert' AND pending))
SELECT id, message_index, conversation_startdate, role AS from_role, agent_id, agents.name AS agent_name, channel, directory_id, userfullname
FROM message_rows
LEFT JOIN (SELECT agent_id, arg_max(agent_name, recency) AS name FROM loaded WHERE agent_name IS NOT NULL GROUP BY ALL) agents USING (agent_id)
LEFT JOIN (SELECT directory_id, first(fullname ORDER BY recency DESC) AS userfullname FROM ranked_users GROUP BY ALL) people USING (directory_id)
WHERE recency IN (SELECT max(recency) FROM loaded GROUP BY id)
