"""Time-based split of conversations into training and scoring sets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.sources.scratch import materialize


def split_by_start(
    examples: DataFrame, reviews: DataFrame, label_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return labelled examples before ``cutoff``, and all examples from it onward or undated.

    Only the training set is joined to the reviews, which prevents label leakage from the
    scoring set. The examples are materialized first so that content is parsed only once.
    """
    materialized = materialize(examples, "examples")
    is_before_cutoff = F.coalesce(
        F.col("conversation_startdate") < cutoff, F.lit(False)
    )
    labels = reviews.dropna(subset=label_col).select(
        F.expr("transcript_id AS id"), label_col
    )
    return materialized.filter(is_before_cutoff).join(
        labels, "id"
    ), materialized.filter(~is_before_cutoff)
