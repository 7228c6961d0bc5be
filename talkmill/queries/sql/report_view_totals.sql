SELECT view_id, count(DISTINCT id) AS conversations, count(id) AS messages, count(DISTINCT directory_id) AS users
FROM report_views v
LEFT JOIN gold_rows g ON change = 'stored'
    AND (date_from IS NULL OR conversation_startdate >= date_from) AND (date_to IS NULL OR conversation_startdate <= date_to)
    AND (v.agent_name IS NULL OR g.agent_name = v.agent_name) AND (v.channel IS NULL OR g.channel = v.channel)
GROUP BY ALL
