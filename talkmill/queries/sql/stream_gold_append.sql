SELECT id, _commit_version, message_index, text, conversation_part_starttime, userid, "from", from_icon
FROM gold_rows
WHERE change = 'insert'
