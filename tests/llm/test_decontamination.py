"""Test decontamination against a brute-force search for each benchmark item's n-grams."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talkmill.llm.decontamination import remove_benchmark_passages
from talkmill.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SENTENCE,
    assert_extra_columns_preserved,
    make_documents_df,
    get_physical_plan,
    random_words,
    count_by_columns,
    with_clashing_columns,
)


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered))


def brute_force_contamination(words, items):
    spans, matched_ids = set(), set()
    for item_id, item_words, size in items:
        ngrams = {item_words[i : i + size] for i in range(len(item_words) - size + 1)}
        hits = {
            (i, i + size) for i in range(len(words)) if words[i : i + size] in ngrams
        }
        spans |= hits
        matched_ids |= {item_id} if hits else set()
    return spans, matched_ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 5)), max_size=6
    ),
    st.text("abcd", max_size=40),
)
def test_automaton_matches_brute_force(item_specs, text):
    items = [
        BenchmarkItem(str(n), words, min(size, len(words)))
        for n, (words, size) in enumerate(item_specs)
    ]
    automaton = SuffixAutomaton(items)
    spans, matched_ids = automaton.scan(text)
    assert (set(spans), matched_ids) == brute_force_contamination(text, items)
    assert len(automaton.moves) <= 1 + 2 * sum(len(item.words) for item in items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_hits_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(5)
    passages = [random_words(rng, rng.randrange(1, 40), 60) for _ in range(15)]
    benchmark = [
        *enumerate(map(" ".join, passages)),
        (None, SENTENCE),
        (3, "東京。"),
        (20, None),
    ]
    benchmark += [(21, " ?! "), (22, " ".join(passages[0]))]
    rows = [*EDGE_CASE_ROWS, (99, " ".join(random_words(rng, 110_000) + passages[4]))]
    for doc_id in range(60):
        leaked_words = rng.choice(passages)[rng.randrange(3) :][: rng.randrange(8, 14)]
        words = random_words(rng, 9, 60) + leaked_words + random_words(rng, 9, 60)
        rows.append((doc_id, rng.choice([" ", ", ", "_"]).join(words).title()))
    documents_df = with_clashing_columns(
        make_documents_df(spark, rows), "hit_spans", "item_ids", "n_hit"
    )
    benchmark_df = with_clashing_columns(
        make_documents_df(spark, benchmark, "item_id"), "offset", "doc_id"
    )
    result = remove_benchmark_passages(
        documents_df, benchmark_df, block_bytes=block_bytes
    ).collect()

    tokenized = [
        ("" if n is None else str(n), tokenize_words(text)) for n, text in benchmark
    ]
    items = [
        (item_id, item_words, min(len(item_words), 10))
        for item_id, item_words in tokenized
        if item_words
    ]
    for row in result:
        words = tokenize_words(row.text)
        spans, matched_ids = brute_force_contamination(words, items)
        hit_positions = {i for span in spans for i in range(*span)}
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
        )
        assert tokenize_words(row.kept_text) == tuple(
            w for i, w in enumerate(words) if i not in hit_positions
        )
        assert hit_positions or row.kept_text == row.text
    assert count_by_columns(result, "doc_id", "text") == count_by_columns(rows, 0, 1)
    assert_extra_columns_preserved(result)


def test_removes_match_shorter_than_window_when_item_coverage_is_met(spark):
    benchmark_df = make_documents_df(
        spark, [(1, "one two three four five six")], "item_id"
    )
    documents_df = make_documents_df(
        spark, [(1, "Say: Two, three, four! Stop."), (2, "five six seven")]
    )
    result_df = remove_benchmark_passages(
        documents_df, benchmark_df, item_coverage=0.5
    ).orderBy("doc_id")
    assert [row.kept_text for row in result_df.collect()] == [
        "Say: ! Stop.",
        "five six seven",
    ]


def test_scans_corpus_once_without_shuffle(spark):
    documents_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    result_df = remove_benchmark_passages(
        documents_df, make_documents_df(spark, [(1, "4")], "item_id")
    )
    plan = get_physical_plan(result_df.filter("n_hit > 0"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_tables(spark):
    empty_benchmark_df = make_documents_df(spark, [], "item_id")
    assert (
        remove_benchmark_passages(
            make_documents_df(spark, []), empty_benchmark_df
        ).collect()
        == []
    )
    assert (
        remove_benchmark_passages(
            make_documents_df(spark, EDGE_CASE_ROWS), empty_benchmark_df
        )
        .filter("n_hit > 0")
        .isEmpty()
    )
