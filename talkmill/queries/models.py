"""Queries that fit a model and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from talkmill.models.clusters import cluster_questions
from talkmill.models.forecast import forecast_volumes
from talkmill.models.resolution import predict_resolution
from talkmill.models.topics import predict_topics
from talkmill.operators.transcripts import get_conversation_headers, conversations
from talkmill.sources.folder import REVIEWS, TRANSCRIPTS, read_table

PREDICT_FROM = date(2025, 3, 1)
FORECAST_HISTORY = (date(2025, 1, 1), date(2025, 3, 9))


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A topic for each conversation from ``PREDICT_FROM`` on, learned from earlier labels."""
    current = conversations(read_table(spark, data_dir, TRANSCRIPTS))
    return predict_topics(current, read_table(spark, data_dir, REVIEWS), PREDICT_FROM)


def resolution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each conversation from ``PREDICT_FROM`` on met the user's need."""
    current = conversations(read_table(spark, data_dir, TRANSCRIPTS))
    return predict_resolution(
        current, read_table(spark, data_dir, REVIEWS), PREDICT_FROM
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's expected conversations on the fourteen days after ``FORECAST_HISTORY``."""
    headers = get_conversation_headers(read_table(spark, data_dir, TRANSCRIPTS))
    return forecast_volumes(headers, *FORECAST_HISTORY)


def question_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation's opening question, in one of up to forty clusters."""
    return cluster_questions(conversations(read_table(spark, data_dir, TRANSCRIPTS)))
