WITH volumes AS (
    SELECT agent_id, conversation_startdate AS day, count(*) AS n
    FROM conversation_rows
    WHERE agent_id IS NOT NULL AND started IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day) + 28, max(day), INTERVAL 1 DAY))::DATE AS conversation_startdate FROM volumes
), compared AS (
    SELECT
        agent_id, conversation_startdate,
        coalesce(sum(n) FILTER (WHERE day = conversation_startdate), 0)::BIGINT AS conversations,
        coalesce(sum(n) FILTER (WHERE conversation_startdate - day IN (7, 14, 21, 28)), 0) / 4 AS expected
    FROM calendar, volumes
    GROUP BY ALL
)
SELECT *, (conversations - expected) / sqrt(expected + 1) AS score, abs(score) > 3 AS unusual
FROM compared
WHERE conversations > 0 OR expected > 0
