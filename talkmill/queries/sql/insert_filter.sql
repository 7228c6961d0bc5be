SELECT
    id, started AS conversation_starttime, conversation_startdate,
    bot_conversationtranscriptidname, bot_conversationtranscriptid, _commit_version
FROM transcript_rows
WHERE change = 'insert'
