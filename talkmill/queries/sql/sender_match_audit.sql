WITH used AS (
    SELECT directory_id, count(*) AS messages, count(DISTINCT id) AS conversations
    FROM message_rows
    WHERE change = 'stored' AND directory_id IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT directory_id, count(id) AS user_rows, count(DISTINCT id) AS user_ids, messages, conversations
    FROM used LEFT JOIN ranked_users USING (directory_id)
    GROUP BY ALL
)
SELECT
    *, CASE user_rows WHEN 0 THEN 0 ELSE messages * (user_rows - 1) END AS extra_gold_rows,
    user_rows = 0 AND lower(trim(directory_id, E' \t\r\n')) IN (
        SELECT lower(trim(directory_id, E' \t\r\n')) FROM ranked_users WHERE directory_id IS NOT NULL
    ) AS near_match
FROM matched
WHERE user_rows <> 1
