SELECT
    id, versionnumber, coalesce(content LIKE '"%"', false) AS was_wrapped,
    CASE WHEN was_wrapped THEN replace(content[2:-2], '""', '"') ELSE content END AS content
FROM conversationtranscript
