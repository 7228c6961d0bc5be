"""Test that each stage detects its injected cases and leaves other documents unchanged."""

import random

import pytest

from corpus_pipeline import STAGES, run
from talkmill.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    count_by_columns,
    with_clashing_columns,
)

RNG = random.Random(3)


def random_line(n_words):
    return " ".join(
        "".join(RNG.choices("aeiklmnost", k=RNG.randrange(2, 6)))
        for _ in range(n_words)
    )


ITEM = random_line(25)
FOOTER = random_line(12)
LONG_LINE = random_line(3000)
UNIQUE_LINES = [random_line(60) for _ in range(3)]
CLEAN_DOCS = {
    **{doc_id: f"{random_line(40)}\n{random_line(40)}" for doc_id in range(60)},
    60: FOOTER,
    61: LONG_LINE,
}
# "blargoz" is a placeholder for a toxic term.
TOXIC_DOCS = {
    doc_id: f"{random_line(30)} blargoz {random_line(30)} blargoz"
    for doc_id in range(100, 130)
}
EXACT_COPY, WITH_FOOTER, NEAR_COPY, WITH_LEAK, MOSTLY_LEAK = range(200, 205)
INJECTED_DOCS = {
    EXACT_COPY: CLEAN_DOCS[0],
    WITH_FOOTER: f"{UNIQUE_LINES[0]}\n{FOOTER}",
    NEAR_COPY: f"{LONG_LINE} extra",
    WITH_LEAK: f"{UNIQUE_LINES[1]} {ITEM} {UNIQUE_LINES[2]}",
    MOSTLY_LEAK: f"Question: {ITEM}",
}
CORPUS = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS


def make_corpus_df(spark, rows):
    metadata_exprs = (
        "'xx' AS lang",
        "'test' AS source",
        "bigint(length(text)) AS n_chars",
    )
    return make_documents_df(spark, rows).selectExpr("*", *metadata_exprs)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 3
    ]
    tables = {
        "documents": make_corpus_df(spark, CORPUS.items()),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": make_documents_df(spark, [(1, ITEM)], "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("stage", "dropped", "rewritten"),
    [
        ("toxicity", {*TOXIC_DOCS}, {}),
        ("line_dedup", {EXACT_COPY}, {WITH_FOOTER: UNIQUE_LINES[0]}),
        ("simhash_near_dedup", {EXACT_COPY, NEAR_COPY}, {}),
        (
            "benchmark_decontamination",
            {MOSTLY_LEAK},
            {WITH_LEAK: "  ".join(UNIQUE_LINES[1:])},
        ),
    ],
)
def test_filter_stage_changes_only_targeted_documents(
    spark, folder, stage, dropped, rewritten
):
    documents_df = make_corpus_df(spark, [*CORPUS.items(), *EDGE_CASE_ROWS])
    documents_df = with_clashing_columns(
        documents_df, "toxic", "kept_text", "n_removed", "n_hit"
    )
    result_df = dict(STAGES)[stage](spark, documents_df, folder)
    rows = result_df.collect()

    expected_edge_rows = EDGE_CASE_ROWS
    if stage == "simhash_near_dedup":
        expected_edge_rows = {
            EDGE_CASE_ROWS[0],
            *(row for row in EDGE_CASE_ROWS if (row[1] or "").strip()),
        }
    expected_rows = [
        row for row in (CORPUS | rewritten).items() if row[0] not in dropped
    ]
    assert count_by_columns(rows, "doc_id", "text") == count_by_columns(
        [*expected_rows, *expected_edge_rows], 0, 1
    )
    assert result_df.dtypes == documents_df.dtypes
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert all((row.toxic, row.kept_text) == ("toxic", "kept_text") for row in rows)
    assert_extra_columns_preserved(rows)


def test_pipeline_packs_only_documents_that_pass_all_stages(spark, folder):
    assert {row.doc_id for row in run(spark, folder).collect()} == {
        *CLEAN_DOCS,
        WITH_FOOTER,
        WITH_LEAK,
    }


def test_all_stages_handle_empty_input(spark, folder):
    documents_df = make_corpus_df(spark, [])
    for name, stage in STAGES:
        documents_df = materialize(stage(spark, documents_df, folder), name)
    assert documents_df.isEmpty() and "sequence_id" in documents_df.columns
