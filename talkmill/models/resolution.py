"""Predict whether a user's request was resolved, using labelled conversations for training."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import extract_terms
from talkmill.models.labels import split_by_start
from talkmill.models.vocabulary import (
    UNLIMITED_ITERATIONS,
    find_frequent_terms,
    hash_terms,
)
from talkmill.operators.messages import AGENT_ROLE, USER_ROLE, with_messages
from talkmill.sources.scratch import cached

# Minimum document frequency of a feature, as a count and as a fraction of the training examples.
_LEAST_COUNT, _LEAST_SHARE = 3, 0.005


def predict_resolution(
    conversations: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``resolved_probability`` for non-empty conversations from ``cutoff`` onward.

    Fits a logistic regression on conversation features. If the vocabulary is empty or a class
    is missing from the training set, every conversation gets the smoothed resolution rate.
    """
    examples = (
        with_messages(conversations, "role", "text")
        .filter("size(messages) > 0")
        .selectExpr(
            "id",
            "conversation_startdate",
            f"{hash_terms(_build_features_expr())} AS signs",
        )
    )
    train_df, scoring_df = split_by_start(examples, reviews, "resolved", cutoff)
    with cached(train_df):
        total_count, resolved_count = train_df.selectExpr(
            "count(*)", "count_if(resolved)"
        ).collect()[0]
        min_count = max(_LEAST_COUNT, _LEAST_SHARE * total_count)
        vocabulary = find_frequent_terms(train_df, "signs", min_count)
        if not vocabulary or resolved_count in (0, total_count):
            prior = (resolved_count + 1) / (total_count + 2)
            return scoring_df.select("id", F.lit(prior).alias("resolved_probability"))
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "signs", "features"
        )
        train_features = vectorizer.transform(
            train_df.selectExpr("signs", "double(resolved) AS label")
        )
        model = LogisticRegression(
            regParam=0.05, maxIter=UNLIMITED_ITERATIONS, tol=1e-3
        ).fit(train_features)
    probability = vector_to_array(F.col("probability"))[1].alias("resolved_probability")
    return model.transform(vectorizer.transform(scoring_df)).select("id", probability)


def _build_features_expr() -> str:
    """Build SQL for features from conversation metadata, the last user message and agent text."""
    user_texts = f"filter(messages, m -> m.role = {USER_ROLE}).text"
    agent_texts = f"filter(messages, m -> m.role = {AGENT_ROLE}).text"
    return f"""array_distinct(array_compact(concat(
        array(
            concat('agent:', agent_id),
            concat('length:', int(log2(size(messages)))),
            concat('user length:', int(log2(size({user_texts}) + 1))),
            concat('last role:', try_element_at(messages, -1).role)),
        transform(activities.type, type -> concat('activity:', type)),
        transform({extract_terms(f"try_element_at({user_texts}, -1)")}, t -> concat('user ends:', t)),
        transform({extract_terms(f"array_join({agent_texts}, ' ')")}, t -> concat('agent says:', t)))))"""
