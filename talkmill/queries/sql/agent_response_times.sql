WITH responses AS (
    SELECT agent_id, sent_second - lag(sent_second) OVER in_order AS wait
    FROM conversation_messages
    WHERE role IN (0, 1)
    WINDOW in_order AS (PARTITION BY id ORDER BY message_index)
    QUALIFY role = 0 AND lag(role) OVER in_order = 1 AND wait >= 0
)
SELECT
    agent_id, count(*) AS responses, count(*) FILTER (WHERE wait <= 5) AS within_5s,
    list(wait ORDER BY wait)[(count(*) * 50 + 99) // 100] AS median_wait,
    list(wait ORDER BY wait)[(count(*) * 90 + 99) // 100] AS p90_wait,
    list(wait ORDER BY wait)[(count(*) * 99 + 99) // 100] AS p99_wait
FROM responses
GROUP BY ALL
