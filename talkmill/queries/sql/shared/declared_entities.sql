SELECT revision, coalesce(declaration ->> '$.name', '') AS entity, json_extract(declaration, '$.attributes[*]') AS attributes
FROM (
    SELECT revision, unnest(entities) AS declaration, generate_subscripts(entities, 1) AS place
    FROM (SELECT revision, CASE WHEN json_valid(body) THEN json_extract(body, '$.entities[*]') END AS entities FROM export_manifest)
)
QUALIFY place = max(place) OVER (PARTITION BY revision, entity)
