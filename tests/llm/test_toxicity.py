"""Test toxicity severity models on held-out texts."""

import random

import numpy as np
import pytest

from talkmill.llm.ordinal_regression import SparseRows, fit_cumulative_logit
from talkmill.llm.toxicity import grade_toxicity, train_severity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    count_by_columns,
    with_clashing_columns,
)

# Nonsense words stand in for insults, keyed by the grade of the texts that contain them.
TOXIC_WORDS_BY_GRADE = {0: "", 1: "grumpel", 2: "snarvik", 5: "blargoz"}
LABELS_SCHEMA = "doc_id bigint, grade int"


def make_labeled_texts(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        grade = rng.choice([0, 0, 0, *TOXIC_WORDS_BY_GRADE])
        words = [
            "".join(rng.choices("aeiklmnost", k=rng.randrange(2, 6))) for _ in range(80)
        ]
        words += [
            TOXIC_WORDS_BY_GRADE[grade] + rng.choice(["", "s", "ing", "ish!"])
            for _ in range(3)
        ]
        yield doc_id, " ".join(rng.sample(words, len(words))), grade


@pytest.fixture(scope="module")
def model(spark):
    rows = list(make_labeled_texts(seed=1, count=600))
    labels = [(doc_id, grade) for doc_id, _, grade in rows]
    labels += [*labels[:9], (None, 5), (3, None), (9001, 5), (77777, 1)]
    documents_df = make_documents_df(
        spark, [*(row[:2] for row in rows), *EDGE_CASE_ROWS]
    )
    return train_severity_model(
        with_clashing_columns(documents_df, "grade"),
        with_clashing_columns(spark.createDataFrame(labels, LABELS_SCHEMA), "text"),
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.normal(size=(20_000, 4)) * (rng.random((20_000, 4)) < 0.5)
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_logit(
        SparseRows(*features.nonzero(), features[features != 0]), 4, levels, 1.0
    )
    assert np.concatenate(fitted) == pytest.approx(
        np.append(weights, thresholds), abs=0.08
    )


def test_predicted_severity_matches_held_out_grades(spark, model):
    rows = list(make_labeled_texts(seed=2, count=300))
    predictions_df = grade_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]), model
    ).orderBy("doc_id")
    severity, toxic = np.array(predictions_df.select("severity", "toxic").collect()).T
    grades = np.array([grade for *_, grade in rows])
    assert np.abs(severity - grades).mean() < 0.15
    assert (toxic == (grades > 0)).mean() > 0.98
    assert (
        list(model.grades) == list(TOXIC_WORDS_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )


def test_flags_toxic_end_of_long_text_but_not_edge_case_rows(spark, model):
    long_text = "some kind words " * 80_000 + f"{TOXIC_WORDS_BY_GRADE[5]} " * 9000
    rows = [*EDGE_CASE_ROWS, (1, long_text)]
    result = grade_toxicity(
        with_clashing_columns(make_documents_df(spark, rows), "toxic"), model
    ).collect()
    assert count_by_columns(result, "doc_id", "toxic") == count_by_columns(
        [(n, n == 1) for n, _ in rows], 0, 1
    )
    for row in result:
        assert min(row.grade_probabilities) >= 0
        assert sum(row.grade_probabilities) == pytest.approx(1)
    assert_extra_columns_preserved(result)
    assert grade_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "sample_size", "severities"),
    [([], 9, {0}), ([(1, 3), (2, 0), (2, 3)], 9, {3}), ([(1, 1), (2, 2)], 1, {1, 2})],
)
def test_sample_with_fewer_than_two_grades_yields_constant_model(
    spark, labels, sample_size, severities
):
    documents_df = make_documents_df(spark, [(1, "some text"), (2, "?")])
    model = train_severity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_size
    )
    ((severity, toxic),) = count_by_columns(
        grade_toxicity(documents_df, model).collect(), "severity", "toxic"
    )
    assert severity in severities and not toxic
