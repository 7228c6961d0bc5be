SELECT * FROM message_rows WHERE recency IN (SELECT recency FROM conversation_rows)
