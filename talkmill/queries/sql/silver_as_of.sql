WITH changed AS (
    SELECT * FROM transcript_rows
    WHERE pending AND change IN ('insert', 'update_postimage', 'delete')
        AND _commit_version <= (SELECT max(commit_version) FROM transcript_history WHERE committed_at < TIMESTAMPTZ '2025-04-20 00:00:00+00')
    QUALIFY _commit_version = max(_commit_version) OVER (PARTITION BY id)
)
SELECT id, started AS conversationstarttime, agent_name, versionnumber, _commit_version, length(content)::INT AS content_chars
FROM transcript_rows
WHERE recency IN (SELECT max(recency) FROM changed WHERE change <> 'delete' GROUP BY id)
    OR recency IN (SELECT recency FROM conversation_rows ANTI JOIN changed USING (id))
