SELECT
    id, row_number() OVER (PARTITION BY id ORDER BY conversation_part_starttime, message_index, text, "from", from_icon)::INT AS line_number,
    conversation_part_starttime, message_index, "from", from_icon, text
FROM gold_rows
WHERE change = 'stored'
