WITH steps AS (
    SELECT revision, lag(revision) OVER (ORDER BY revision) AS former FROM export_manifest QUALIFY former IS NOT NULL
), placed AS (
    SELECT * FROM declared_attributes QUALIFY ordinal = min(ordinal) OVER (PARTITION BY revision, entity, attribute_name)
), earlier AS (
    SELECT s.revision, s.former, entity, attribute_name, ordinal AS old_ordinal, spark_type AS old_type
    FROM steps s JOIN placed p ON p.revision = s.former
), later AS (
    SELECT revision, former, entity, attribute_name, ordinal AS new_ordinal, spark_type AS new_type
    FROM steps JOIN placed USING (revision)
), compared AS (
    SELECT * FROM earlier FULL JOIN later USING (revision, former, entity, attribute_name)
)
SELECT
    revision, entity, attribute_name, old_ordinal, new_ordinal, old_type, new_type,
    NOT (old_ordinal IS NULL AND new_ordinal >= (
        SELECT count(*) FROM declared_attributes a WHERE a.revision = c.former AND a.entity = c.entity
    )) AS breaking
FROM compared c
WHERE old_ordinal IS DISTINCT FROM new_ordinal OR old_type IS DISTINCT FROM new_type
