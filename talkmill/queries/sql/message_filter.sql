SELECT id, message_index, activity_id FROM message_rows WHERE change = 'stored'
