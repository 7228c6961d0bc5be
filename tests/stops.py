"""Inject failures at commit time to simulate losing the cluster mid-job."""

from contextlib import contextmanager
from unittest.mock import patch

from talkmill.sources.tables import Table


class Stop(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def inject_commit_failure(when: str, table_name: str = ""):
    """Raise ``Stop`` just ``before`` or ``after`` a commit to ``table_name`` (default: any table)."""
    original_publish = Table.publish

    def publish_with_failure(table, commit):
        is_target = table.name.endswith(f"{table_name}`")
        if when == "after" or not is_target:
            original_publish(table, commit)
        if is_target:
            raise Stop

    with patch.object(Table, "publish", publish_with_failure):
        yield
