-- Every field of every delivery of a data file, as text and as each type that it is valid for.
SELECT
    * EXCLUDE (raw),
    nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '') AS value,
    TRY_CAST(regexp_extract(value, '^[+-]?\d+$') AS BIGINT) AS as_bigint,
    TRY_CAST(as_bigint AS INT) AS as_int,
    TRY_CAST(as_bigint AS SMALLINT) AS as_smallint,
    TRY_CAST(regexp_extract(value, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(18, 6)) AS as_decimal,
    TRY_CAST(regexp_extract(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS as_double,
    TRY_CAST(as_double AS FLOAT) AS as_float,
    CASE lower(value) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean,
    TRY_CAST(regexp_extract(value, '^\d{4}-\d\d-\d\d$') AS DATE) AS as_date,
    CASE
        WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d(T[\d:.]+)?') THEN TRY_CAST(value AS TIMESTAMP)
        WHEN regexp_full_match(value, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)') THEN timezone('UTC', TRY_CAST(value AS TIMESTAMPTZ))
    END AS as_timestamp
FROM (
    SELECT * EXCLUDE (fields), len(fields)::INT AS field_count, unnest(fields) AS raw, generate_subscripts(fields, 1) - 1 AS ordinal
    FROM (
        SELECT
            * EXCLUDE (records),
            generate_subscripts(records, 1) AS record_number,
            regexp_extract_all(unnest(records) || ',', '((?:"[^"]*"|[^",])*),', 1) AS fields
        FROM (
            SELECT
                delivery_id, file_path, landed_at, split_part(file_path, '/', 1) AS entity,
                regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM export_files
            WHERE regexp_full_match(file_path, '[^/]+/[^/_.][^/]*\.csv')
        )
    )
)
