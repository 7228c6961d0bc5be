SELECT id, started AS conversationstarttime, started - INTERVAL 4 HOUR AS conversation_starttime
FROM transcript_rows
WHERE change = 'stored'
