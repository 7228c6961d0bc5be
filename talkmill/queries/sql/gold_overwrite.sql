SELECT id, message_index, sent AS conversation_part_starttime FROM gold_rows WHERE change = 'stored'
