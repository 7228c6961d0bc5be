SELECT
    agent_id, channel, count(*) AS messages,
    count(*) FILTER (WHERE coalesce(phrase, '') = '') AS blank_text,
    count(*) FILTER (WHERE coalesce(role, -1) NOT IN (0, 1)) AS unknown_role,
    count(*) FILTER (WHERE sent IS NULL) AS no_time,
    count(*) FILTER (WHERE role = 1 AND directory_id IS NULL) AS anonymous,
    count(*) FILTER (WHERE sent < sent_before) AS out_of_order
FROM (SELECT *, lag(sent IGNORE NULLS) OVER (PARTITION BY recency ORDER BY message_index) AS sent_before FROM message_rows)
WHERE change = 'stored'
GROUP BY ALL
