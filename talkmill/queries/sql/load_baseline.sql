WITH ends AS (
    SELECT coalesce(max(_commit_version), -1) AS baseline, true AS is_full FROM conversationtranscript
    UNION ALL
    SELECT max(commit_version), false FROM transcript_history WHERE committed_at < TIMESTAMPTZ '2025-04-20 00:00:00+00'
    UNION ALL
    SELECT max(commit_version), false FROM transcript_history
), sizes AS (
    SELECT baseline, count(id) AS size
    FROM (SELECT DISTINCT baseline FROM ends WHERE baseline >= (SELECT baseline FROM ends WHERE is_full))
    LEFT JOIN gold_rows ON change = 'stored' OR (change = 'insert' AND pending AND _commit_version <= baseline)
    GROUP BY ALL
)
SELECT baseline, size - lag(size, 1, 0) OVER (ORDER BY baseline) AS added_rows FROM sizes
