"""Build report tables from regular catalog tables, for BI tools to query by name."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from talkmill.functions.times import DEFAULT_HOUR_OFFSET
from talkmill.plans.gold import DEFAULT_TABLE, GoldTable, initial_load
from talkmill.reports import pages
from talkmill.sources.catalog import create_namespace
from talkmill.sources.silver import CatalogSilver
from talkmill.sources.tables import Table


class ReportTables(NamedTuple):
    """Qualified names of the gold table and the report page tables derived from it."""

    gold: str
    summary: str
    drillthrough: str
    detail: str


def publish_report(
    spark: SparkSession,
    source_catalog: str,
    source_schema: str,
    target_catalog: str,
    target_schema: str,
    table: str = DEFAULT_TABLE,
    hour_offset: int = DEFAULT_HOUR_OFFSET,
    location: str | None = None,
) -> ReportTables:
    """Rebuild gold from a schema of regular catalog tables, then publish all report tables.

    If the target schema does not exist, it is created at ``location`` (default: the warehouse).
    """
    silver = CatalogSilver(spark, f"{source_catalog}.{source_schema}")
    target = f"{target_catalog}.{target_schema}"
    create_namespace(spark, target, location)
    initial_load(spark, silver, target, table, hour_offset)
    return publish_pages(GoldTable(spark, target, table))


def publish_pages(gold: GoldTable) -> ReportTables:
    """Replace the tables ``<gold>_summary``, ``_drillthrough`` and ``_detail`` beside gold.

    Each keeps its old rows until its new ones are complete.
    """
    messages = gold.messages()
    summary = _publish_page(gold, "summary", pages.build_daily_summary(messages))
    drillthrough = _publish_page(
        gold, "drillthrough", pages.get_agent_conversations(messages)
    )
    detail_df = pages.get_conversation_detail(
        messages, drillthrough=drillthrough.rows()
    )
    detail = _publish_page(gold, "detail", detail_df)
    return ReportTables(gold.name, summary.name, drillthrough.name, detail.name)


def _publish_page(gold: GoldTable, page: str, df: DataFrame) -> Table:
    table = Table(gold.spark, gold.namespace, f"{gold.short_name}_{page}")
    table.overwrite(df)
    return table
