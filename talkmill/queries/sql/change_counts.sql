SELECT
    commit_version, timezone('UTC', any_value(committed_at)) AS committed_at, count(id) AS change_rows,
    count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
    sum(inserts) OVER (ORDER BY commit_version)::BIGINT AS inserts_so_far,
    commit_version = (SELECT max(commit_version) FROM transcript_history) AS is_latest
FROM transcript_history LEFT JOIN transcript_changes ON commit_version = _commit_version
WHERE commit_version > (SELECT coalesce(max(_commit_version), -1) FROM conversationtranscript)
GROUP BY commit_version
