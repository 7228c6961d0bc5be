SELECT
    row_number() OVER (ORDER BY sent DESC NULLS LAST, id, message_index DESC, role, text) AS place,
    id, message_index, conversation_part_starttime, role AS from_role, text
FROM message_rows
WHERE change = 'stored'
