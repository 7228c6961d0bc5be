SELECT * EXCLUDE (elements), unnest(elements) AS activity, generate_subscripts(elements, 1)::INT - 1 AS message_index
FROM (SELECT * EXCLUDE (content, document), json_extract(document, '$.activities[*]') AS elements FROM transcript_rows)
