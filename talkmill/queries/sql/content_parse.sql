SELECT
    id, versionnumber, document IS NOT NULL AS readable,
    CASE WHEN json_type(document, '$.activities') = 'ARRAY' THEN
        coalesce(array_to_string([coalesce(a ->> '$.type', '') FOR a IN json_extract(document, '$.activities[*]')], ','), '')
    END AS activity_types
FROM transcript_rows
WHERE change = 'stored'
