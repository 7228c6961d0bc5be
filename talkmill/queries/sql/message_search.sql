SELECT
    id, message_index,
    len([w FOR w IN regexp_extract_all(text, '[\p{L}\p{Nd}]+') IF lower(w) IN ('refund', 'password')])::INT AS matches,
    text, lag(text) OVER in_order AS previous_text, lead(text) OVER in_order AS next_text
FROM conversation_messages
WINDOW in_order AS (PARTITION BY id ORDER BY message_index)
QUALIFY matches > 0
