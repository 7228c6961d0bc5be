WITH changed AS (
    SELECT * FROM transcript_rows
    WHERE pending AND change IN ('insert', 'update_postimage', 'delete')
    QUALIFY _commit_version = max(_commit_version) OVER (PARTITION BY id)
), merged AS (
    SELECT * FROM gold_rows
    WHERE (change = 'stored' AND id NOT IN (SELECT id FROM changed))
        OR recency IN (SELECT max(recency) FROM changed WHERE change <> 'delete' GROUP BY id)
), leavers AS (
    SELECT directory_id FROM ranked_users QUALIFY first(isdisabled) OVER (PARTITION BY id ORDER BY recency DESC)
)
SELECT
    CASE WHEN conversation_startdate < DATE '2025-03-02' THEN 'archive' ELSE 'gold' END AS stored_in,
    id, _commit_version, conversation_startdate, message_index, text, userid
FROM merged
WHERE id NOT IN (SELECT id FROM merged JOIN leavers USING (directory_id))
