"""Track a derived table's baseline: the last processed source version, committed with its data."""

from typing import Any

from talkmill.sources.silver import Silver
from talkmill.sources.tables import Table


class BaselineError(RuntimeError):
    """Raised when a table cannot be updated incrementally and needs an initial load."""


def build_baseline_properties(silver: Silver, version: int) -> dict[str, Any]:
    """Return the table properties to commit with data loaded from source ``version``."""
    return {"source": silver.identity, "baseline": version}


def load_baseline(table: Table, silver: Silver) -> int:
    """Return the stored baseline, or raise ``BaselineError`` if it is missing or from another source."""
    properties = table.properties
    if "baseline" not in properties:
        raise BaselineError(
            f"{table.name} has no baseline. Run the initial load first."
        )
    if properties["source"] != silver.identity:
        raise BaselineError(
            f"{table.name} was loaded from another source, or before silver was reset, so an"
            " increment would load conversations twice. Run the initial load again."
        )
    return properties["baseline"]
