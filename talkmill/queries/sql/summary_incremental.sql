WITH weighted AS (
    SELECT *, CASE WHEN change IN ('stored', 'insert', 'update_postimage') THEN 1 WHEN change IN ('delete', 'update_preimage') THEN -1 END AS weight
    FROM transcript_rows LEFT JOIN (SELECT recency, count(*) AS size FROM message_rows GROUP BY recency) USING (recency)
    WHERE change = 'stored' OR pending
)
SELECT conversation_startdate, agent_name, sum(weight)::BIGINT AS transcript_rows, sum(weight * coalesce(size, 0))::BIGINT AS messages
FROM weighted
GROUP BY conversation_startdate, agent_name
HAVING sum(weight) <> 0 OR messages <> 0
