"""Data quality checks on the raw export, using its archived deliveries and manifests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.quoting import split_fields, extract_first_field, split_records
from talkmill.functions.values import is_valid
from talkmill.operators.columns import with_pushdown_barrier
from talkmill.sources.deliveries import filter_data_deliveries, get_latest_deliveries
from talkmill.sources.manifest import get_declared_entities


def find_bad_records(deliveries: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return records that ingestion would misalign or partly null, with their fields and reason.

    The latest delivery of each path is validated against the manifest in effect when it landed.
    Spark's CSV reader silently pads and truncates records, so they are split in SQL instead.
    """
    is_effective = "published_at < landed_at AND (superseded_at IS NULL OR landed_at <= superseded_at)"
    # Drop file bodies before looking up attributes, as the join on entity would be skewed.
    expected_attributes_df = (
        get_latest_deliveries(filter_data_deliveries(deliveries.drop("body")))
        .join(
            get_declared_entities(manifests).join(
                _build_revision_history(manifests), "revision"
            ),
            "entity",
        )
        .filter(is_effective)
        .select("delivery_id", "attributes")
    )
    # File bodies compress so well that Spark underestimates their size and would use too few
    # partitions, or even broadcast them.
    bodies_df = deliveries.repartition("delivery_id")
    records_df = bodies_df.join(
        expected_attributes_df.hint("merge"), "delivery_id"
    ).selectExpr(
        "file_path",
        "attributes",
        f"posexplode({split_records('body')}) AS (place, record)",
    )
    invalid_attributes = f"""zip_with(fields, attributes, (value, attribute) -> IF(
        value = '' OR {is_valid("value", "attribute.spark_type")}, NULL, attribute))"""
    first_invalid = f"IF(size(fields) = size(attributes), get(array_compact({invalid_attributes}), 0), NULL)"
    fields_df = with_pushdown_barrier(records_df, "fields", split_fields("record"))
    return (
        with_pushdown_barrier(fields_df, "invalid", first_invalid)
        .selectExpr(
            "file_path",
            "place + 1L AS record_number",
            "size(fields) AS field_count",
            """CASE WHEN size(fields) < size(attributes) THEN 'too_few_fields'
                    WHEN size(fields) > size(attributes) THEN 'too_many_fields'
                    WHEN invalid IS NOT NULL THEN 'bad_value' END AS reason""",
            "invalid.attribute_name AS bad_attribute",
            "fields",
        )
        .filter("reason IS NOT NULL")
    )


def detect_manifest_changes(manifests: DataFrame) -> DataFrame:
    """Return attributes that were added, removed, moved or retyped since the previous revision.

    Files have no header, so only appending an attribute is backward compatible. Any other change
    is ``breaking``: older files would be parsed incorrectly under the new manifest.
    """
    attributes_df = (
        get_declared_entities(manifests)
        .selectExpr(
            "revision", "entity", "posexplode(attributes) AS (ordinal, attribute)"
        )
        .join(_build_revision_history(manifests), "revision")
    )
    # Emit each attribute as the new value for its own revision and the old value for the next.
    comparison_df = attributes_df.selectExpr(
        "entity",
        "attribute.attribute_name",
        "struct(ordinal, attribute.spark_type AS type) AS placed",
        "stack(2, IF(is_first, NULL, revision), true, next_revision, false) AS (compared, is_new)",
    ).filter("compared IS NOT NULL")
    old_attribute_count = (
        "coalesce(sum(former_places) OVER (PARTITION BY compared, entity), 0)"
    )
    return (
        comparison_df.groupBy("compared", "entity", "attribute_name")
        .agg(
            F.expr("min(placed) FILTER (WHERE NOT is_new) AS old"),
            F.expr("min(placed) FILTER (WHERE is_new) AS new"),
            F.expr("count_if(NOT is_new) AS former_places"),
        )
        .selectExpr(
            "*", f"old IS NOT NULL OR new.ordinal < {old_attribute_count} AS breaking"
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "compared AS revision",
            "entity",
            "attribute_name",
            "old.ordinal AS old_ordinal",
            "new.ordinal AS new_ordinal",
            "old.type AS old_type",
            "new.type AS new_type",
            "breaking",
        )
    )


def find_rewritten_files(deliveries: DataFrame) -> DataFrame:
    """Return data files whose first and latest bodies differ, with added and removed ID counts.

    Each path is ingested only once, so the records in ``ids_added`` require a re-ingest to load.
    """
    files_df = filter_data_deliveries(deliveries)
    sort_key = "struct(landed_at, delivery_id)"
    # Most paths are delivered only once. Filter them out before reading any file bodies.
    first_last_df = (
        files_df.groupBy("file_path")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr(
                f"array(min({sort_key}).delivery_id, max({sort_key}).delivery_id) AS ends"
            ),
        )
        .filter("deliveries > 1")
        .selectExpr("deliveries", "posexplode(ends) AS (end, delivery_id)")
    )
    record_ids = f"array_remove(array_distinct(transform(records, r -> {extract_first_field('r')})), '')"
    digests_df = with_pushdown_barrier(
        files_df.join(first_last_df, "delivery_id"), "records", split_records("body")
    ).selectExpr(
        "file_path",
        "deliveries",
        "end",
        f"struct(sha2(body, 256) AS digest, size(records) AS records, {record_ids} AS ids) AS body",
    )
    return (
        digests_df.groupBy("file_path", "deliveries")
        .agg(F.expr("min_by(body, end) AS first"), F.expr("max_by(body, end) AS last"))
        .filter("first.digest <> last.digest")
        .selectExpr(
            "file_path",
            "deliveries",
            "bigint(first.records) AS first_records",
            "bigint(last.records) AS last_records",
            "bigint(size(array_except(last.ids, first.ids))) AS ids_added",
            "bigint(size(array_except(first.ids, last.ids))) AS ids_removed",
        )
    )


def audit_entity_coverage(deliveries: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the file count and total size for each entity that is ``declared`` or has data files.

    Files of an undeclared entity cannot be ingested, and a declared entity without files may have
    been dropped from the export.
    """
    file_sizes_df = filter_data_deliveries(deliveries).selectExpr(
        "* EXCEPT (body)", "octet_length(body) AS size"
    )
    exported_df = (
        get_latest_deliveries(file_sizes_df)
        .groupBy("entity")
        .agg(F.expr("count(*) AS data_files"), F.expr("sum(size) AS data_bytes"))
    )
    declared_df = get_declared_entities(manifest).selectExpr(
        "entity", "true AS declared"
    )
    return declared_df.join(exported_df, "entity", "full").fillna(
        {"declared": False, "data_files": 0, "data_bytes": 0}
    )


def _build_revision_history(manifests: DataFrame) -> DataFrame:
    """Return each revision's successor and validity period.

    The unpartitioned windows process only revision numbers and timestamps.
    """
    return manifests.selectExpr(
        "revision",
        "published_at",
        "lag(revision) OVER (ORDER BY revision) IS NULL AS is_first",
        "lead(revision) OVER (ORDER BY revision) AS next_revision",
        """min(published_at) OVER (ORDER BY revision
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS superseded_at""",
    )
