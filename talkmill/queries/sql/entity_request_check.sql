SELECT
    entity,
    CASE WHEN d.revision IS NULL THEN 'missing' WHEN r.entity IS NULL THEN 'available' ELSE 'selected' END AS status,
    CASE WHEN d.revision IS NOT NULL THEN coalesce(len(attributes), 0)::INT END AS attribute_count
FROM (SELECT unnest(['systemuser', 'Systemuser', 'conversationtranscript', '', 'incident', 'x_draft']) AS entity) r
FULL JOIN (SELECT * FROM declared_entities WHERE revision = (SELECT max(revision) FROM export_manifest)) d USING (entity)
