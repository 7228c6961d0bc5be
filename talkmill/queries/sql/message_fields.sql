SELECT
    id, message_index, channel AS channelId, text, epoch AS conversation_part_timestamp,
    directory_id AS from_aadObjectId, sender_id AS from_id, role AS from_role
FROM message_rows
WHERE change = 'stored'
