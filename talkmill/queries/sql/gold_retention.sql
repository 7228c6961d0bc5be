SELECT
    CASE WHEN conversation_startdate < DATE '2025-01-31' THEN 'archive' ELSE 'gold' END AS stored_in,
    conversation_startdate, count(*) AS gold_rows, count(DISTINCT id) AS conversations
FROM gold_rows
WHERE change = 'stored'
GROUP BY ALL
