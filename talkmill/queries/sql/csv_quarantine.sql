WITH bodies AS (
    SELECT delivery_id, (SELECT max(revision) FROM export_manifest WHERE published_at < f.landed_at) AS revision
    FROM export_files f
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, delivery_id DESC) = 1
), checked AS (
    SELECT
        file_path, record_number, field_count, len(attributes) AS expected,
        arg_min(attribute_name, ordinal) FILTER (WHERE value IS NOT NULL AND CASE spark_type
            WHEN 'bigint' THEN as_bigint IS NULL WHEN 'int' THEN as_int IS NULL WHEN 'smallint' THEN as_smallint IS NULL
            WHEN 'decimal(18,6)' THEN as_decimal IS NULL WHEN 'double' THEN as_double IS NULL
            WHEN 'float' THEN as_float IS NULL WHEN 'boolean' THEN as_boolean IS NULL
            WHEN 'date' THEN as_date IS NULL WHEN 'timestamp' THEN as_timestamp IS NULL END) AS invalid
    FROM csv_fields
    JOIN bodies USING (delivery_id)
    JOIN declared_entities USING (revision, entity)
    LEFT JOIN declared_attributes USING (revision, entity, ordinal)
    GROUP BY ALL
)
SELECT
    file_path, record_number, field_count,
    CASE sign(field_count - expected) WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields' ELSE 'bad_value' END AS reason,
    CASE WHEN field_count = expected THEN invalid END AS bad_attribute
FROM checked
WHERE field_count <> expected OR invalid IS NOT NULL
