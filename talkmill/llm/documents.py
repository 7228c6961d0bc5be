"""Helpers for keying documents and adding result columns while preserving their other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return the key that identifies and sorts documents: id (nulls last), then text hash.

    The key depends only on the row, so it is deterministic across task retries.
    """
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)"
    )


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of later filters."""
    temp_col = get_unused_column_prefix(documents)
    struct_df = documents.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_findings(
    documents: DataFrame,
    join_key: Column,
    findings: DataFrame,
    result_fn: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``findings`` and add the fields of ``result_fn(finding)`` as columns.

    ``findings`` must have two columns: a unique join key and the finding. The finding is null
    for unmatched documents.
    """
    temp_col = get_unused_column_prefix(documents)
    renamed_df = findings.toDF(f"{temp_col}_key", temp_col)
    joined_df = documents.join(renamed_df, join_key == F.col(f"{temp_col}_key"), "left")
    return with_struct_fields(joined_df, result_fn(F.col(temp_col))).drop(
        *renamed_df.columns
    )


def select_one_per_key(
    documents: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one document per matching key in the single-column DataFrame ``keys_df``."""
    temp_col = get_unused_column_prefix(documents)
    matched_df = documents.withColumn(temp_col, key).join(
        keys_df.toDF(temp_col), temp_col, "left_semi"
    )
    return matched_df.dropDuplicates([temp_col]).drop(temp_col)


def get_unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefix = "_working"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix = f"_{prefix}"
    return prefix
