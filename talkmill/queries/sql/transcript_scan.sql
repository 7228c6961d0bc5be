SELECT
    id, started AS conversation_starttime, conversation_startdate,
    bot_conversationtranscriptidname, bot_conversationtranscriptid, content
FROM transcript_rows
WHERE change = 'stored'
