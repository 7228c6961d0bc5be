SELECT id, conversation_startdate, message_index, conversation_part_starttime, text, "from"
FROM gold_rows
WHERE change = 'stored' AND conversation_startdate BETWEEN DATE '2025-01-15' AND DATE '2025-03-15'
    AND agent_name = 'Front Desk' AND channel = 'webchat'
