WITH changed AS (
    SELECT * FROM transcript_rows
    WHERE pending AND change IN ('insert', 'update_postimage', 'delete')
    QUALIFY _commit_version = max(_commit_version) OVER (PARTITION BY id)
)
SELECT id, agent_name, message_index, text, userid, _commit_version
FROM gold_rows
WHERE (change = 'stored' AND id NOT IN (SELECT id FROM changed))
    OR recency IN (SELECT max(recency) FROM changed WHERE change <> 'delete' GROUP BY id)
