WITH RECURSIVE links AS (
    SELECT DISTINCT sender_id, nullif(directory_id, '') AS directory_id
    FROM message_rows
    WHERE change = 'stored' AND role = 1 AND sender_id <> ''
), reach AS (
    SELECT sender_id AS origin, sender_id FROM links
    UNION
    SELECT origin, far.sender_id FROM reach JOIN links near USING (sender_id) JOIN links far USING (directory_id)
)
SELECT
    origin AS sender_id, min(links.sender_id) AS group_id,
    count(DISTINCT links.sender_id) AS sender_ids, count(DISTINCT directory_id) AS directory_ids
FROM reach JOIN links USING (sender_id)
GROUP BY origin
