"""Test the predefined corpus queries on the sample data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from talkmill.llm import definitions, queries
from talkmill.llm.toxicity import grade_toxicity, train_severity_model
from talkmill.sources.folder import read_table
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def medium_data(small_data):
    return str(Path(small_data).with_name("sf0.01"))


@pytest.mark.parametrize(
    "name", ["substring_dedup", "benchmark_decontamination", "exact_dedup"]
)
def test_query_matches_reference_sql(spark, medium_data, name):
    result_df = getattr(queries, name)(spark, medium_data)
    assert_matches_sql(result_df, getattr(definitions, name.upper()), medium_data)


def test_language_id_is_accurate_on_held_out_documents(spark, medium_data):
    documents_df = read_table(spark, medium_data, queries.DOCUMENTS)
    rows = (
        queries.language_id(spark, medium_data)
        .join(documents_df, "doc_id")
        .drop("text")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == documents_df.count() and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_held_out_toxic_documents_are_flagged(spark, large_data):
    documents_df = read_table(spark, large_data, queries.DOCUMENTS)
    grades_df = queries.load_toxicity_grades(spark, large_data)
    model = train_severity_model(documents_df, grades_df.filter("doc_id % 4 > 0"))
    predictions_df = grade_toxicity(
        documents_df.join(grades_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    toxic_rate_by_grade = dict(
        predictions_df.groupBy("grade").agg(F.expr("avg(int(toxic))")).collect()
    )
    assert toxic_rate_by_grade[1] > 0.9 and toxic_rate_by_grade[0] < 0.01


def test_packed_sequence_count_is_within_one_of_lower_bound(spark, medium_data):
    layout_df = queries.best_fit_packing(spark, medium_data)
    counts_df = layout_df.selectExpr(
        "count(DISTINCT sequence_id)", "ceil(sum(length) / 4096)"
    )
    sequence_count, lower_bound = counts_df.first()
    assert lower_bound <= sequence_count <= lower_bound + 1


def test_license_scan_matches_exactly_the_documents_with_license_line(
    spark, medium_data
):
    documents_df = read_table(spark, medium_data, queries.DOCUMENTS)
    expected_df = documents_df.filter(
        "text RLIKE '(?i)(licensed|released) under|rights reserved'"
    )
    actual_df = queries.license_scan(spark, medium_data).filter("license IS NOT NULL")
    assert {row.doc_id for row in actual_df.collect()} == {
        row.doc_id for row in expected_df.collect()
    }
