SELECT
    _commit_version, count(*) AS transcript_rows, count(*) - count(m.n) AS messageless_rows,
    coalesce(sum(a.n), 0)::BIGINT AS activities, coalesce(sum(m.n), 0)::BIGINT AS messages,
    coalesce(sum(g.unmatched), 0)::BIGINT AS unmatched_messages, coalesce(sum(g.n), 0)::BIGINT AS gold_rows
FROM transcript_rows
LEFT JOIN (SELECT recency, count(*) AS n FROM activity_rows GROUP BY recency) a USING (recency)
LEFT JOIN (SELECT recency, count(*) AS n FROM message_rows GROUP BY recency) m USING (recency)
LEFT JOIN (SELECT recency, count(*) AS n, count(*) - count(userentraid) AS unmatched FROM gold_rows GROUP BY recency) g USING (recency)
WHERE change = 'stored'
GROUP BY ALL
