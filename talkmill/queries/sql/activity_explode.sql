WITH chosen AS (
    SELECT min(child.key) AS array_name FROM transcript_rows, json_each(document) child WHERE change = 'stored' AND child.type = 'ARRAY'
), arrays AS (
    SELECT id, array_name, json_extract(json_extract(document, '/' || array_name), '$[*]') AS elements
    FROM transcript_rows, chosen
    WHERE change = 'stored'
), exploded AS (
    SELECT id, array_name, generate_subscripts(elements, 1)::INT - 1 AS activity_index, unnest(elements) AS activity FROM arrays
    UNION ALL
    SELECT id, array_name, NULL, NULL FROM arrays WHERE coalesce(len(elements), 0) = 0
)
SELECT
    id, array_name, activity_index, activity ->> '$.type' AS activity_type, activity ->> '$.channelId' AS channel,
    activity ->> '$.from.id' AS sender_id, activity ->> '$.text' AS text
FROM exploded
