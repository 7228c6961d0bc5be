"""Classify new conversations by topic, using older labelled conversations for training."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import extract_terms
from talkmill.models.labels import split_by_start
from talkmill.models.vocabulary import hash_terms
from talkmill.operators.columns import with_pushdown_barrier
from talkmill.operators.messages import USER_ROLE, with_messages
from talkmill.sources.scratch import cached

# Standard deviations by which a term's chi-square must exceed its mean under the null hypothesis.
_SIGNIFICANCE_THRESHOLD = 5


def predict_topics(
    conversations: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``predicted_topic`` for conversations from ``cutoff`` onward with a user message.

    Fits naive Bayes on the terms in user messages. Chi-square feature selection keeps noise,
    such as names and long pasted logs, from outweighing the few informative terms.
    """
    user_texts = f"filter(messages, m -> m.role = {USER_ROLE}).text"
    features_expr = hash_terms(extract_terms("array_join(spoken, ' ')"))
    examples = (
        with_pushdown_barrier(
            with_messages(conversations, "role", "text"), "spoken", user_texts
        )
        .filter("size(spoken) > 0")
        .selectExpr("id", "conversation_startdate", f"{features_expr} AS terms")
    )
    train_df, scoring_df = split_by_start(examples, reviews, "topic", cutoff)
    with cached(train_df):
        topic_counts = (
            train_df.groupBy("topic")
            .count()
            .orderBy(F.desc("count"), "topic")
            .collect()
        )
        topics = F.lit([row.topic for row in topic_counts]).cast("array<string>")
        vocabulary = (
            _select_discriminative_terms(train_df, dict(topic_counts))
            if len(topic_counts) > 1
            else []
        )
        if not vocabulary:
            return scoring_df.select("id", F.get(topics, 0).alias("predicted_topic"))
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "features"
        )
        label = F.array_position(topics, F.col("topic")) - 1
        model = NaiveBayes().fit(
            vectorizer.transform(train_df.withColumn("label", label))
        )
    predicted_topic = F.get(topics, F.expr("int(prediction)")).alias("predicted_topic")
    return model.transform(vectorizer.transform(scoring_df)).select(
        "id", predicted_topic
    )


def _select_discriminative_terms(
    train_df: DataFrame, topic_counts: dict[str, int]
) -> list[str]:
    """Select the hashed terms significantly associated with topic, using a chi-square test."""
    total_count = sum(topic_counts.values())
    dof = len(topic_counts) - 1
    topic_priors = F.map_from_arrays(
        F.lit(list(topic_counts)),
        F.lit([count / total_count for count in topic_counts.values()]),
    )
    significant_terms = (
        train_df.selectExpr("topic", "explode(terms) AS term")
        .groupBy("term", "topic")
        .agg(F.expr("double(count(*)) AS seen"))
        .withColumn("share", topic_priors[F.col("topic")])
        .groupBy("term")
        .agg(F.expr("sum(seen * seen / share) / sum(seen) - sum(seen) AS chi_square"))
        .filter(F.col("chi_square") > dof + _SIGNIFICANCE_THRESHOLD * (2 * dof) ** 0.5)
    )
    return sorted(row.term for row in significant_terms.collect())
