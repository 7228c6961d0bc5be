SELECT
    row_number() OVER (ORDER BY started DESC NULLS LAST, id, agent_name, agent_id) AS place,
    id, started AS conversation_starttime, conversation_startdate, agent_name, agent_id
FROM transcript_rows
WHERE change = 'stored'
