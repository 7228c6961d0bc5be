SELECT id, message_index, role AS from_role, from_icon FROM gold_rows WHERE change = 'stored'
