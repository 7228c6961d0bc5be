SELECT
    id, started - INTERVAL 4 HOUR AS conversation_starttime, conversation_startdate, bot_conversationtranscriptidname,
    agent_id AS bot_conversationtranscriptId, channel AS channelId, text, epoch AS conversation_part_timestamp,
    directory_id AS from_aadObjectId, sender_id AS from_id, role AS from_role, conversation_part_starttime,
    userid, userentraid, userfullname, useremailaddress, "from", from_icon, message_index, _commit_version
FROM gold_rows
WHERE change = 'insert' AND pending AND _commit_version <= (SELECT max(commit_version) FROM transcript_history)
