WITH active AS (
    SELECT DISTINCT directory_id, conversation_startdate AS day
    FROM conversation_messages
    WHERE role = 1 AND directory_id IS NOT NULL AND started IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date FROM active
)
SELECT
    activity_date,
    count(DISTINCT directory_id) FILTER (WHERE day = activity_date) AS users_1d,
    count(DISTINCT directory_id) FILTER (WHERE day > activity_date - 7) AS users_7d,
    count(DISTINCT directory_id) AS users_28d
FROM calendar JOIN active ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY ALL
