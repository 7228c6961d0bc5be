"""Shared model utilities. Feature hashing bounds model size without dropping any terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERM_BUCKETS = 1 << 18

# Spark ML estimators require an iteration limit. Use the maximum so that tolerance ends the fit.
UNLIMITED_ITERATIONS = 2**31 - 1


def hash_terms(terms: str) -> str:
    """Build SQL that maps an array of terms to distinct hash bucket ids, as strings."""
    return f"array_distinct(transform({terms}, term -> string(pmod(hash(term), {TERM_BUCKETS}))))"


def find_frequent_terms(df: DataFrame, column: str, min_count: float) -> list[str]:
    """Return the terms of a :func:`hash_terms` column that occur in at least ``min_count`` rows."""
    counts = df.select(F.explode(column).alias("term")).groupBy("term").count()
    return sorted(
        row.term for row in counts.filter(F.col("count") >= min_count).collect()
    )
