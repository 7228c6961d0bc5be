"""Run the library's jobs from a shell or a scheduler."""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from talkmill.audits.silver import get_latest_rows
from talkmill.functions.times import DEFAULT_HOUR_OFFSET
from talkmill.plans import edits, publish, upkeep
from talkmill.plans.baselines import BaselineError
from talkmill.plans.gold import (
    DEFAULT_TABLE,
    GoldTable,
    incremental_load,
    initial_load,
    merge_changes,
)
from talkmill.plans.refresh import refresh
from talkmill.plans.report import publish_report
from talkmill.plans.star import load_star
from talkmill.plans.sync import sync_export
from talkmill.reports import pages
from talkmill.session import build_session
from talkmill.sources.deliveries import read_folder_deliveries
from talkmill.sources.export import sample_records
from talkmill.sources.folder import TRANSCRIPTS, USERS
from talkmill.sources.manifest import (
    UndeclaredEntityError,
    parse_entity_names,
    read_manifest,
)
from talkmill.sources.silver import SilverTable, UnversionedSourceError
from talkmill.sources.tables import MissingTableError
from talkmill.streaming.ingest import ingest_entities, reingest_entities

_EXPECTED_ERRORS = (
    BaselineError,
    FileNotFoundError,
    MissingTableError,
    UndeclaredEntityError,
    UnversionedSourceError,
)

_OPTIONS = {
    "export_root": {
        "required": True,
        "help": "folder with model.json and a folder per entity",
    },
    "entities": {
        "default": f"{TRANSCRIPTS},{USERS}",
        "help": "comma-separated entity names",
    },
    "entity": {"default": TRANSCRIPTS},
    "columns": {"required": True, "nargs": "+"},
    "size": {"type": int, "default": 5, "help": "how many rows to show"},
    "checkpoints": {
        "required": True,
        "help": "shared folder that keeps the ingest's progress",
    },
    "silver": {"required": True, "help": "silver namespace"},
    "source": {"required": True, "help": "silver namespace to read"},
    "target": {"required": True, "help": "namespace to write"},
    "source_catalog": {"default": "spark_catalog"},
    "source_schema": {
        "required": True,
        "help": "schema with the transcript and user tables",
    },
    "target_catalog": {"default": "spark_catalog"},
    "target_schema": {"required": True, "help": "schema to write, created if absent"},
    "gold": {"required": True, "help": "gold namespace"},
    "table": {"default": DEFAULT_TABLE, "help": "name of the gold table"},
    "archive": {
        "default": f"{DEFAULT_TABLE}_archive",
        "help": "name of the archive table",
    },
    "hour_offset": {
        "type": int,
        "default": DEFAULT_HOUR_OFFSET,
        "help": "local time minus UTC",
    },
    "deduplicate": {
        "action": "store_true",
        "help": "use only the current copy of each record",
    },
    "keep_days": {"type": int, "required": True},
    "as_of": {"type": date.fromisoformat, "help": "by default today, in UTC"},
    "first_date": {"type": date.fromisoformat},
    "last_date": {"type": date.fromisoformat},
    "agent": {"help": "agent name"},
    "channel": {},
    "transcript_id": {"required": True},
    "csv_option": {
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "VALUE"),
        "help": "timestampFormat, dateFormat or an option of Spark's CSV reader; may be repeated",
    },
    "output": {
        "help": "new folder to write the result to as Parquet, instead of printing it"
    },
}


def _show_latest_rows(
    spark: SparkSession, silver: str, entities: str, size: int
) -> DataFrame:
    """Show the most recently loaded rows of silver tables."""
    tables = {
        name: SilverTable(spark, silver, name).read()
        for name in parse_entity_names(entities)
    }
    return get_latest_rows(tables, size).orderBy("table_name", "place")


def _quarantine(
    spark: SparkSession, export_root: str, silver: str, target: str
) -> DataFrame:
    """Quarantine malformed export records and transcripts that produce no gold rows."""
    export_dfs = read_folder_deliveries(spark, export_root), read_manifest(
        spark, export_root
    )
    bad_records_df = publish.quarantine_records(*export_dfs, target)
    bad_transcripts_df = publish.quarantine_content(
        SilverTable(spark, silver, TRANSCRIPTS).read(), target
    )
    reasons_df = bad_records_df.select("reason").union(
        bad_transcripts_df.select("reason")
    )
    return reasons_df.groupBy("reason").count().orderBy("reason")


def _backfill(spark: SparkSession, silver: str, gold: str, table: str) -> None:
    """Backfill sender names for users who arrived in silver after their messages."""
    upkeep.backfill_senders(
        GoldTable(spark, gold, table), SilverTable(spark, silver, USERS).read()
    )


def _archive(
    spark: SparkSession,
    gold: str,
    table: str,
    archive: str,
    keep_days: int,
    as_of: date | None,
) -> None:
    """Move conversations past the retention period to the archive."""
    tables = GoldTable(spark, gold, table), GoldTable(spark, gold, archive)
    upkeep.archive_expired(*tables, as_of or datetime.now(UTC).date(), keep_days)


def _erase(
    spark: SparkSession, silver: str, gold: str, table: str, archive: str
) -> None:
    """Erase departed users' conversations from the gold table and its archive."""
    users_df = SilverTable(spark, silver, USERS).read()
    upkeep.erase_departed_users(
        GoldTable(spark, gold, table), users_df, GoldTable(spark, gold, archive)
    )


def _compact(spark: SparkSession, gold: str, table: str) -> None:
    """Compact the small files written by incremental loads."""
    edits.compact(GoldTable(spark, gold, table))


def _show_summary(
    spark: SparkSession, gold: str, table: str, **filters: date | str | None
) -> DataFrame:
    """Show conversations, messages and users per day, agent and channel."""
    messages_df = GoldTable(spark, gold, table).messages(
        filters["first_date"], filters["last_date"]
    )
    summary_df = pages.build_daily_summary(
        pages.filter_messages(messages_df, **filters)
    )
    return summary_df.orderBy("conversation_startdate", "agent_name", "channel")


def _show_drillthrough(
    spark: SparkSession, gold: str, table: str, **filters: date | str | None
) -> DataFrame:
    """Show an agent's conversations, with their time span and message count."""
    messages_df = GoldTable(spark, gold, table).messages(
        filters["first_date"], filters["last_date"]
    )
    conversations_df = pages.get_agent_conversations(
        pages.filter_messages(messages_df, **filters)
    )
    return conversations_df.orderBy("agent_name", "first_time", "id")


def _show_detail(
    spark: SparkSession, gold: str, table: str, transcript_id: str
) -> DataFrame:
    """Show one conversation."""
    return pages.get_conversation_detail(
        GoldTable(spark, gold, table).messages(), transcript_id
    )


_COMMANDS = {
    "sample": (sample_records, "export_root entity columns size csv_option"),
    "ingest": (ingest_entities, "export_root entities target checkpoints csv_option"),
    "reingest": (
        reingest_entities,
        "export_root entities target checkpoints csv_option",
    ),
    "newest": (_show_latest_rows, "silver entities size"),
    "initial-load": (initial_load, "source target table hour_offset deduplicate"),
    "incremental-load": (incremental_load, "source target table hour_offset"),
    "merge": (merge_changes, "source target table hour_offset"),
    "refresh": (
        refresh,
        "export_root entities silver checkpoints target table hour_offset csv_option",
    ),
    "sync": (sync_export, "export_root silver target table hour_offset csv_option"),
    "publish": (
        publish_report,
        "source_catalog source_schema target_catalog target_schema table hour_offset",
    ),
    "star": (load_star, "source target"),
    "quarantine": (_quarantine, "export_root silver target"),
    "backfill": (_backfill, "silver gold table"),
    "archive": (_archive, "gold table archive keep_days as_of"),
    "erase": (_erase, "silver gold table archive"),
    "compact": (_compact, "gold table"),
    "summary": (_show_summary, "gold table first_date last_date agent channel output"),
    "drillthrough": (
        _show_drillthrough,
        "gold table first_date last_date agent channel output",
    ),
    "detail": (_show_detail, "gold table transcript_id output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    warehouse = options.pop("warehouse")
    output = options.pop("output", None)
    csv_options = dict(options.pop("csv_option", None) or ())
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("talkmill").setLevel(logging.INFO)
    spark = build_session(
        settings={"spark.sql.warehouse.dir": warehouse} if warehouse else None
    )
    try:
        result = job(spark, **options, **csv_options)
    except _EXPECTED_ERRORS as error:
        sys.exit(f"talkmill: {error}")
    if output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        _print_rows(result)
    elif result is not None:
        print(result)


def _print_rows(df: DataFrame) -> None:
    """Print every row as CSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    string_df = df.select(
        *(df[index].cast("string") for index in range(len(df.columns)))
    )
    writer.writerows(string_df.toLocalIterator(prefetchPartitions=True))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="talkmill", description=__doc__)
    parser.add_argument(
        "--warehouse", help="folder of the namespaces; by default Spark's setting"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        help_text = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser
