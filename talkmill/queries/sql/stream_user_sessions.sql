WITH events AS (
    SELECT directory_id, sent, id, message_index
    FROM message_rows
    WHERE change = 'stored' AND role = 1 AND directory_id IS NOT NULL AND sent IS NOT NULL
), openings AS (
    SELECT directory_id, sent AS session_start
    FROM events
    QUALIFY coalesce(sent > lag(sent) OVER (PARTITION BY directory_id ORDER BY sent) + INTERVAL 1800 SECOND, true)
)
SELECT
    e.directory_id, session_start, max(sent) AS session_end,
    count(DISTINCT (id, message_index)) AS messages, count(DISTINCT id) AS conversations
FROM events e ASOF JOIN openings o ON o.directory_id = e.directory_id AND sent >= session_start
GROUP BY ALL
