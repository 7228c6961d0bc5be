SELECT id, started AS conversationstarttime, conversation_startdate FROM transcript_rows WHERE change = 'stored'
