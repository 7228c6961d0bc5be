SELECT coalesce(max(_commit_version), -1) AS version FROM conversationtranscript
