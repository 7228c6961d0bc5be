"""Test incremental token counts against a full re-encode of the edited text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talkmill.llm.token_counts import SegmentTree, apply_edits, with_token_trees
from talkmill.llm.vocabularies import (
    BYTE_BPE,
    TokenCounter,
    load_byte_encoding,
    resolve_vocabulary_path,
)
from talkmill.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SENTENCE,
    assert_extra_columns_preserved,
    make_documents_df,
    count_by_columns,
    with_clashing_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\xa0",
    "\x1c",
    "'",
    "s",
    "'ll",
    "12",
    "!?",
    "東京",
    "word" * 9,
]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, SENTENCE]), max_size=60).map("".join)
EDITS_SCHEMA = "array<struct<start: bigint, stop: bigint, replacement: string>>"


@pytest.fixture(scope="module")
def count():
    encode = load_byte_encoding(resolve_vocabulary_path(BYTE_BPE)).encode_ordinary
    return lambda text: len(encode(text))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(resolve_vocabulary_path(BYTE_BPE))


def test_counts_millions_of_consecutive_spaces(count, counter):
    # The vocabulary has no multi-space token, so each additional space adds one token.
    assert (
        SegmentTree(f"a{' ' * 2_000_000}b", counter).total == count("a b") + 1_999_999
    )


@settings(max_examples=400, deadline=None)
@given(TEXTS, st.data())
def test_segment_tree_sums_stay_correct_after_random_edits(count, counter, text, data):
    tree = SegmentTree(text, counter)
    for _ in range(6):
        leaf_ends = [len("".join(tree.leaves[:i])) for i in range(len(tree.leaves) + 1)]
        offsets = st.integers(0, len(text)) | st.sampled_from(leaf_ends)
        start, stop = sorted(data.draw(st.tuples(offsets, offsets)))
        stop = data.draw(st.sampled_from([start, stop]))
        replacement = data.draw(st.sampled_from(["", *FRAGMENTS]) | TEXTS)
        tree.replace(start, stop, replacement)
        text = text[:start] + replacement + text[stop:]
        assert ("".join(tree.leaves), tree.total) == (text, count(text))
        for sums in (tree.chars, tree.tokens):
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(tree.leaves))
            )


def test_materialized_trees_accept_edits_and_reencode_only_nearby_text(spark, count):
    rows = [*EDGE_CASE_ROWS, (1, f"{SENTENCE}. " * 20_000)]
    documents_df = with_clashing_columns(
        make_documents_df(spark, rows), "token_tree", "n_tokens"
    )
    trees_df = materialize(with_token_trees(documents_df), "trees")
    assert all(row.n_tokens == count(row.text or "") for row in trees_df.collect())

    def make_edits_column(start, stop, replacement):
        return F.array(F.struct(*map(F.lit, (start, stop, replacement)))).cast(
            EDITS_SCHEMA
        )

    edited_df = materialize(
        apply_edits(trees_df, make_edits_column(3, 9, "n't  ")), "trees"
    )
    result = apply_edits(
        edited_df, make_edits_column(700_000, 700_300, " 42")
    ).collect()
    expected = [
        (doc_id, f"{(text or '')[:3]}n't  {(text or '')[9:]}") for doc_id, text in rows
    ]
    expected = [
        (doc_id, f"{text[:700_000]} 42{text[700_300:]}") for doc_id, text in expected
    ]
    assert count_by_columns(result, "doc_id", "text") == count_by_columns(
        expected, 0, 1
    )
    assert all(
        row.n_tokens == count(row.text) and row.reencoded_chars < 250 for row in result
    )
    assert_extra_columns_preserved(result)


def test_handles_edge_case_edits_and_missing_trees(spark, count):
    cases = [
        ("abc", None, "abc"),
        ("abc", [None, (None, 2, "x")], "abc"),
        ("abc", [(-5, 1, None), (99, 999, "!")], "bc!"),
        ("abc", [(2, 1, "x"), (1, None, "y")], "aybxc"),
        ("abc", [(0, 3, ""), (0, 0, "new"), (0, 0, "new")], "newnew"),
        (None, [], None),
        (None, [(4, 4, "born")], "born"),
    ]
    cases_df = spark.createDataFrame(
        cases, f"text string, edits {EDITS_SCHEMA}, expected string"
    )
    input_df = with_token_trees(cases_df).unionByName(
        cases_df, allowMissingColumns=True
    )
    for row in apply_edits(input_df, F.col("edits")).collect():
        assert (row.text, row.n_tokens) == (row.expected, count(row.expected or ""))


def test_empty_input(spark):
    assert (
        apply_edits(
            with_token_trees(make_documents_df(spark, [])), F.array().cast(EDITS_SCHEMA)
        ).collect()
        == []
    )
