"""Data quality queries for the export, silver, and the silver-to-gold transformation."""

from pyspark.sql import DataFrame, SparkSession

from talkmill.audits import exports, gold, silver
from talkmill.plans.publish import quarantine_content, quarantine_records
from talkmill.sources.folder import (
    DELIVERIES,
    MANIFESTS,
    TRANSCRIPTS,
    USERS,
    read_table,
    read_transcripts,
)
from talkmill.sources.manifest import (
    check_request,
    get_declared_attributes,
    get_latest_manifest,
)
from talkmill.sources.scratch import create_scratch_namespace

ENTITY_REQUEST = (
    " systemuser,Systemuser ,conversationtranscript,,incident,systemuser,x_draft"
)


def manifest_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity's columns and their ingested types for every manifest revision."""
    return get_declared_attributes(read_table(spark, data_dir, MANIFESTS))


def manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List schema changes per manifest revision and whether they break reads of older files."""
    return exports.detect_manifest_changes(read_table(spark, data_dir, MANIFESTS))


def entity_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``ENTITY_REQUEST`` against the latest manifest: selected, missing or available."""
    return check_request(
        get_latest_manifest(read_table(spark, data_dir, MANIFESTS)), ENTITY_REQUEST
    )


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entities declared in the latest manifest and the exported data volume of each."""
    manifest = get_latest_manifest(read_table(spark, data_dir, MANIFESTS))
    return exports.audit_entity_coverage(
        read_table(spark, data_dir, DELIVERIES), manifest
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return exported records that do not match their manifest schema."""
    deliveries, manifests = (
        read_table(spark, data_dir, name) for name in (DELIVERIES, MANIFESTS)
    )
    target = create_scratch_namespace(spark, "quarantine")
    return quarantine_records(deliveries, manifests, target).drop("fields")


def rewritten_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export files rewritten in place, with their added and removed record ids."""
    return exports.find_rewritten_files(read_table(spark, data_dir, DELIVERIES))


def entity_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each silver table's size and freshness."""
    return silver.compute_table_stats(_read_silver_tables(spark, data_dir))


def latest_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently loaded rows of each silver table."""
    return silver.get_latest_rows(_read_silver_tables(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the silver ingestion lag for each day's conversations."""
    return silver.compute_arrival_lags(read_transcripts(spark, data_dir))


def content_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return transcripts that produce no gold rows."""
    target = create_scratch_namespace(spark, "quarantine")
    rejected = quarantine_content(read_transcripts(spark, data_dir), target)
    return rejected.select("id", "_source_file", "_commit_version", "reason", "content")


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from silver to gold for each silver commit."""
    return gold.reconcile(
        read_transcripts(spark, data_dir), read_table(spark, data_dir, USERS)
    )


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages with missing or implausible fields per agent and channel."""
    return gold.count_field_defects(read_transcripts(spark, data_dir))


def sender_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directory ids that match zero or multiple user rows."""
    users = read_table(spark, data_dir, USERS)
    return gold.find_user_join_mismatches(read_transcripts(spark, data_dir), users)


def _read_silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in (TRANSCRIPTS, USERS)}
