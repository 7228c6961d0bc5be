WITH dated AS (
    SELECT * FROM conversation_rows WHERE started IS NOT NULL
), weeks AS (
    SELECT agent_id, date_trunc('week', started)::DATE AS week_start, count(*) AS conversations FROM dated GROUP BY ALL
)
SELECT
    w.agent_id, w.week_start,
    (SELECT arg_max(agent_name, recency) FROM dated d WHERE d.agent_id IS NOT DISTINCT FROM w.agent_id AND agent_name IS NOT NULL) AS agent_name,
    w.conversations, w.conversations / sum(w.conversations) OVER (PARTITION BY w.week_start) AS week_share,
    w.conversations / p.conversations - 1 AS growth
FROM weeks w LEFT JOIN weeks p ON p.agent_id IS NOT DISTINCT FROM w.agent_id AND p.week_start = w.week_start - 7
