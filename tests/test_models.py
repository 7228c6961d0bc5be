"""Tests that evaluate the models on held-out data. Hand-built conversations are synthetic."""

from datetime import date, timedelta

import pandas as pd
import pytest

from talkmill.models.forecast import forecast_volumes
from talkmill.models.resolution import predict_resolution
from talkmill.models.topics import predict_topics
from talkmill.operators.transcripts import get_conversation_headers, conversations
from talkmill.queries import models
from talkmill.queries.definitions import with_shared_relations
from tests.builders import START, make_df, make_message, transcript, values
from tests.comparison import assert_matches_sql, run_sql

CUTOFF = date(2025, 3, 1)
AFTER_CUTOFF = START + timedelta(70)
NEW_CONVERSATIONS_SQL = (
    "FROM conversation_messages WHERE coalesce(started >= '2025-03-01', true)"
)


def make_conversations_df(spark, rows):
    return conversations(make_df(spark, "conversationtranscript", rows))


def make_reviews_df(spark, label_col, labels_by_id):
    rows = (
        {"transcript_id": key, label_col: value} for key, value in labels_by_id.items()
    )
    return make_df(spark, "transcript_reviews", rows)


def with_labels(predictions_df, data_dir, label_col):
    labels_pdf = pd.read_parquet(f"{data_dir}/transcript_reviews.parquet").dropna(
        subset=label_col
    )
    return predictions_df.toPandas().merge(
        labels_pdf, left_on="id", right_on="transcript_id"
    )


def test_topic_classifier_meets_holdout_accuracy_threshold(spark, large_data):
    eval_pdf = with_labels(
        models.topic_classifier(spark, large_data), large_data, "topic"
    )
    assert (eval_pdf.predicted_topic == eval_pdf.topic).mean() >= 0.75


def test_topic_classifier_trains_only_on_labels_before_cutoff(spark):
    text_by_topic = {"pay": "where is my invoice", "travel": "where is my flight"}
    train_labels = {f"{topic}{n}": topic for topic in text_by_topic for n in range(12)}
    rows = [
        transcript(key, make_message(text_by_topic[topic]))
        for key, topic in train_labels.items()
    ]
    holdout_labels = {f"new{n}": "misleading" for n in range(40)}
    rows += [
        transcript(key, make_message("FLIGHT?"), start=AFTER_CUTOFF)
        for key in holdout_labels
    ]
    rows += [transcript("undated", make_message("invoice"), start=None)]
    predictions_df = predict_topics(
        make_conversations_df(spark, rows),
        make_reviews_df(spark, "topic", train_labels | holdout_labels),
        CUTOFF,
    )
    assert dict(predictions_df.collect()) == dict.fromkeys(holdout_labels, "travel") | {
        "undated": "pay"
    }


@pytest.mark.parametrize("only_topic", [None, "pay"])
def test_falls_back_to_constant_prediction_with_too_few_labels(spark, only_topic):
    rows = [
        transcript("old", make_message()),
        transcript("new", make_message(None), start=AFTER_CUTOFF),
    ]
    conversations_df = make_conversations_df(spark, rows)
    topics_df = predict_topics(
        conversations_df, make_reviews_df(spark, "topic", {"old": only_topic}), CUTOFF
    )
    assert topics_df.collect() == [("new", only_topic)]
    labels_df = make_reviews_df(
        spark, "resolved", {"old": only_topic and True, "new": False}
    )
    probability = 2 / 3 if only_topic else 1 / 2
    assert predict_resolution(conversations_df, labels_df, CUTOFF).collect() == [
        ("new", probability)
    ]


def test_resolution_model_meets_auc_threshold(spark, large_data):
    eval_pdf = with_labels(
        models.resolution_model(spark, large_data), large_data, "resolved"
    )
    assert eval_pdf.resolved_probability.between(0, 1).all()
    ranks = eval_pdf.resolved_probability.rank()
    resolved = eval_pdf.resolved.astype(bool)
    roc_auc = (ranks[resolved].mean() - (resolved.sum() + 1) / 2) / (~resolved).sum()
    assert roc_auc >= 0.7


def test_forecast_outperforms_per_agent_daily_mean_baseline(spark, large_data):
    statement = """SELECT agent_id, conversation_startdate AS day, count(*) AS actual
        FROM conversation_rows WHERE started >= '2025-01-01' GROUP BY ALL"""
    volumes_pdf = run_sql(with_shared_relations(statement), large_data).to_pandas()
    daily_means = (
        volumes_pdf[volumes_pdf.day <= date(2025, 3, 9)]
        .groupby("agent_id")
        .actual.sum()
        / 68
    )
    forecasts_df = models.volume_forecast(spark, large_data).toDF(
        "agent_id", "day", "forecast"
    )
    eval_pdf = (
        forecasts_df.toPandas().merge(volumes_pdf, how="left").fillna({"actual": 0})
    )
    baseline_error = (eval_pdf.agent_id.map(daily_means) - eval_pdf.actual).abs().sum()
    assert (eval_pdf.forecast - eval_pdf.actual).abs().sum() <= 0.9 * baseline_error


def test_forecast_preserves_weekly_seasonality_despite_outlier_and_ignores_future_data(
    spark,
):
    volumes = {day: 6 if day % 7 < 5 else 0 for day in range(28)} | {22: 80, 28: 50}
    rows = [
        transcript(f"{day}-{n}", start=START + timedelta(day))
        for day, volume in volumes.items()
        for n in range(volume)
    ]
    headers_df = get_conversation_headers(
        make_df(spark, "conversationtranscript", rows)
    )
    forecasts_df = forecast_volumes(
        headers_df, date(2025, 1, 1), date(2025, 1, 28), days_ahead=7
    )
    daily_forecasts = [
        forecast for _, forecast in values(forecasts_df, "forecast_date", "forecast")
    ]
    assert daily_forecasts == pytest.approx([6, 6, 6, 6, 6, 0, 0], rel=0.25)


def test_clusters_are_balanced_and_meet_topic_purity_threshold(spark, large_data):
    clusters_df = models.question_clusters(spark, large_data)
    clusters_pdf = clusters_df.toPandas()
    assert clusters_pdf.cluster_id.between(0, 39).all()
    assert clusters_pdf.groupby("question").cluster_id.nunique().max() == 1
    assert clusters_pdf.cluster_id.value_counts(normalize=True).max() <= 0.5
    eval_pdf = with_labels(clusters_df, large_data, "topic")
    assert pd.crosstab(eval_pdf.cluster_id, eval_pdf.topic).max(
        axis=1
    ).sum() >= 0.25 * len(eval_pdf)


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (
            models.topic_classifier,
            f"SELECT DISTINCT id {NEW_CONVERSATIONS_SQL} AND role = 1",
        ),
        (models.resolution_model, f"SELECT DISTINCT id {NEW_CONVERSATIONS_SQL}"),
        (
            models.volume_forecast,
            """SELECT DISTINCT agent_id, DATE '2025-03-10' + n::INT AS forecast_date
            FROM conversation_rows, range(14) days (n) WHERE agent_id IS NOT NULL
            AND conversation_startdate BETWEEN '2025-01-01' AND '2025-03-09'""",
        ),
        (
            models.question_clusters,
            """SELECT id, arg_min(phrase, message_index) AS question
            FROM conversation_messages WHERE role = 1 AND phrase <> '' GROUP BY id""",
        ),
    ],
    ids=["topics", "resolution", "forecast", "clusters"],
)
def test_every_eligible_row_has_a_prediction(spark, request, data, query, statement):
    data_dir = request.getfixturevalue(data)
    result_df = query(spark, data_dir)
    prediction_col = result_df.columns[-1]
    scored_df = result_df.dropna(subset=prediction_col).drop(prediction_col)
    assert_matches_sql(scored_df, with_shared_relations(statement), data_dir)
