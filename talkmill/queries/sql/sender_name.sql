SELECT id, message_index, role AS from_role, "from" FROM gold_rows WHERE change = 'stored'
