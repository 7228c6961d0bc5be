WITH runs (run_number, moment) AS (
    VALUES (0, '-infinity'), (1, '2025-04-08 00:00:00+00'), (2, '2025-04-08 00:00:00+00'), (3, '2025-04-20 00:00:00+00'), (4, 'infinity')
), baselines AS (
    SELECT run_number, greatest(
        (SELECT coalesce(max(_commit_version), -1) FROM conversationtranscript),
        (SELECT max(commit_version) FROM transcript_history WHERE committed_at < moment::TIMESTAMPTZ)
    ) AS baseline_version
    FROM runs
)
SELECT run_number, baseline_version, count(id) AS gold_rows, count(DISTINCT id) AS conversations
FROM baselines LEFT JOIN gold_rows ON change = 'stored' OR (change = 'insert' AND pending AND _commit_version <= baseline_version)
GROUP BY ALL
