WITH paths AS (
    SELECT
        file_path, count(*) AS deliveries,
        first(delivery_id ORDER BY landed_at, delivery_id) AS first_delivery,
        last(delivery_id ORDER BY landed_at, delivery_id) AS last_delivery
    FROM export_files
    WHERE regexp_full_match(file_path, '[^/]+/[^/_.][^/]*\.csv')
    GROUP BY file_path
    HAVING first(body ORDER BY landed_at, delivery_id) <> last(body ORDER BY landed_at, delivery_id)
), ids AS (
    SELECT
        p.file_path, deliveries, value,
        count(*) FILTER (WHERE delivery_id = first_delivery) AS in_first,
        count(*) FILTER (WHERE delivery_id = last_delivery) AS in_last
    FROM paths p LEFT JOIN csv_fields f ON f.file_path = p.file_path AND ordinal = 0
    GROUP BY ALL
)
SELECT
    file_path, deliveries, sum(in_first)::BIGINT AS first_records, sum(in_last)::BIGINT AS last_records,
    count(value) FILTER (WHERE in_first = 0 AND in_last > 0) AS ids_added,
    count(value) FILTER (WHERE in_first > 0 AND in_last = 0) AS ids_removed
FROM ids
GROUP BY ALL
