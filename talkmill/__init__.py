"""Build tables and reports from exported chat-agent transcripts with Spark."""

from talkmill.plans.gold import GoldTable, incremental_load, initial_load, merge_changes
from talkmill.plans.refresh import refresh
from talkmill.plans.report import publish_report
from talkmill.plans.star import Star, load_star
from talkmill.plans.sync import sync_export
from talkmill.session import build_session
from talkmill.streaming.ingest import ingest_entities, reingest_entities

__all__ = [
    "GoldTable",
    "Star",
    "build_session",
    "incremental_load",
    "ingest_entities",
    "initial_load",
    "load_star",
    "merge_changes",
    "publish_report",
    "refresh",
    "reingest_entities",
    "sync_export",
]
