SELECT
    revision, entity, ordinal, attribute ->> '$.name' AS attribute_name, attribute ->> '$.dataType' AS cdm_type,
    CASE
        WHEN lower(cdm_type) = 'int64' THEN 'bigint'
        WHEN lower(cdm_type) = 'int32' THEN 'int'
        WHEN lower(cdm_type) = 'smallinteger' THEN 'smallint'
        WHEN lower(cdm_type) = 'decimal' THEN 'decimal(18,6)'
        WHEN lower(cdm_type) IN ('datetime', 'datetimeoffset') THEN 'timestamp'
        WHEN lower(cdm_type) IN ('double', 'float', 'boolean', 'date', 'binary') THEN lower(cdm_type)
        ELSE 'string'
    END AS spark_type
FROM (SELECT *, unnest(attributes) AS attribute, generate_subscripts(attributes, 1)::INT - 1 AS ordinal FROM declared_entities)
