"""Reference implementations of the queries in plain SQL for DuckDB.

The statements share no logic with the Spark code, so they validate it independently. They expect
each table in the data folder to be registered as a view with the same name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

# CTEs shared by multiple statements, each listed after its dependencies.
_SHARED_RELATIONS = (
    "transcript_rows",
    "activity_rows",
    "message_rows",
    "conversation_rows",
    "conversation_messages",
    "ranked_users",
    "gold_rows",
    "described_facts",
    "declared_entities",
    "declared_attributes",
    "csv_fields",
)


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_sql_definition(query_name: str) -> str:
    """Load the complete SQL statement for a query."""
    return with_shared_relations(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def with_shared_relations(statement: str) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    ctes: list[str] = []
    for name in reversed(_SHARED_RELATIONS):
        if re.search(rf"(FROM|JOIN) {name}\b", "\n".join([statement, *ctes])):
            body = (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{body})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
