SELECT id, message_index, epoch AS conversation_part_timestamp, conversation_part_starttime FROM message_rows WHERE change = 'stored'
