WITH uses AS (
    SELECT DISTINCT agent_id, directory_id, date_trunc('week', started)::DATE AS week
    FROM conversation_messages
    WHERE role = 1 AND directory_id IS NOT NULL AND agent_id IS NOT NULL AND started IS NOT NULL
), cohorts AS (
    SELECT agent_id, directory_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY agent_id, min(week)) AS size
    FROM uses
    GROUP BY agent_id, directory_id
)
SELECT agent_id, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_users, count(*) / any_value(size) AS retention
FROM uses JOIN cohorts USING (agent_id, directory_id)
GROUP BY ALL
