SELECT date_trunc('month', conversation_startdate)::DATE AS start_month, count(*) AS gold_rows, count(DISTINCT id) AS conversations
FROM gold_rows
WHERE change = 'stored' OR (change = 'insert' AND pending AND _commit_version <= (SELECT max(commit_version) FROM transcript_history))
GROUP BY ALL
