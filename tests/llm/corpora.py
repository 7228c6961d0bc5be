"""Small synthetic corpora and related test helpers."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SENTENCE = "the quick brown fox jumps over the lazy dog and runs far away from the farm"

# Nulls, blank texts, duplicate rows and IDs, boundary IDs, unusual whitespace and non-ASCII text.
EDGE_CASE_ROWS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (None, None),
    (None, f"{SENTENCE} without an id"),
    (9004, f"a repeated row\n{SENTENCE.upper()}"),
    (9004, f"a repeated row\n{SENTENCE.upper()}"),
    (9005, "one id with"),
    (9005, f"two texts: {SENTENCE}"),
    (-(2**63), "nul\0inside\x1cand\x85no\xa0break space"),
    (2**63 - 1, "ÉCOLE Straße İstanbul 東京。 🙂 é\r\n"),
]

# Names that the operators use for internal columns.
INTERNAL_COLUMN_NAMES = (
    "_working",
    "__WORKING_key",
    "key",
    "document",
    "rank",
    "count",
    "a.b",
    "original",
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], id_col: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts."""
    schema = pa.schema([(id_col, pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(documents_df: DataFrame, *names: str) -> DataFrame:
    """Add a column for each internal column name and each of ``names``, set to its own name."""
    return documents_df.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *names)}
    )


def assert_extra_columns_preserved(rows: list) -> None:
    """Assert that the internal-name columns from :func:`with_clashing_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def count_by_columns(rows: Iterable, *columns: str) -> Counter:
    """Count rows grouped by the given columns."""
    return Counter(tuple(row[column] for column in columns) for row in rows)


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Sample variable-length words uniformly from a vocabulary of the given size."""
    word_ids = (rng.randrange(vocab_size) for _ in range(count))
    return [f"w{word_id}" + "x" * (word_id % 13) for word_id in word_ids]


def get_physical_plan(df: DataFrame) -> str:
    """Return the query's initial physical plan."""
    return df._jdf.queryExecution().executedPlan().toString()
