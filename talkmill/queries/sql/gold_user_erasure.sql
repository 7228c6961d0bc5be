WITH leavers AS (
    SELECT directory_id FROM ranked_users QUALIFY first(isdisabled) OVER (PARTITION BY id ORDER BY recency DESC)
)
SELECT
    id, count(*) AS rows_before,
    CASE WHEN bool_or(directory_id IN (SELECT directory_id FROM leavers)) THEN 0 ELSE count(*) END AS rows_after
FROM gold_rows
WHERE change = 'stored'
GROUP BY id
