"""Test the suffix array against a naive sort, and line dedup against a brute-force reference."""

import random
from bisect import bisect_left
from itertools import pairwise
from os.path import commonprefix

import pytest

from talkmill.llm.line_dedup import remove_repeated_lines
from talkmill.llm.suffix_array import compute_lcp, sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SENTENCE,
    assert_extra_columns_preserved,
    make_documents_df,
    get_physical_plan,
    count_by_columns,
    with_clashing_columns,
)


def brute_force_line_dedup(texts, min_chars):
    seen_suffixes, results = [], []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            runs = (commonprefix([lines[start:], suffix]) for suffix in seen_suffixes)
            longest_run = max(runs, key=len, default=[])
            run_chars = sum(len(line) + 1 for line in longest_run)
            if (
                any(map(str.strip, longest_run))
                if min_chars is None
                else run_chars >= min_chars
            ):
                removed_indices.update(range(start, start + len(longest_run)))
            seen_suffixes.append(lines[start:])
        kept_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((len(lines), len(removed_indices), kept_text))
    return results


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    sequences = [rng.choices("ab", k=rng.randrange(1, 14)) for _ in range(30)] + [
        ["a"] * 16
    ]
    symbols = sorted(symbol for sequence in sequences for symbol in sequence)
    suffixes = {
        (n, len(s) - i): s[i:] for n, s in enumerate(sequences) for i in range(len(s))
    }
    rows = [
        (
            sequence_id,
            len(sequences[sequence_id]),
            remaining,
            bisect_left(symbols, suffix[0]),
        )
        for (sequence_id, remaining), suffix in suffixes.items()
    ]
    schema = "sequence bigint, length int, remaining int, rank bigint"
    suffix_array = sort_suffixes(spark.createDataFrame(rows, schema))

    sorted_suffixes = sorted(suffixes.values())
    ranks = {
        (row.sequence, row.remaining): row.rank
        for row in suffix_array.suffixes.collect()
    }
    assert ranks == {
        key: bisect_left(sorted_suffixes, suffix) for key, suffix in suffixes.items()
    }
    lcp_df = compute_lcp(suffix_array.suffixes.groupBy("rank").count(), suffix_array)
    adjacent_pairs = (
        pair for pair in pairwise([*sorted_suffixes, []]) if pair[0] != pair[1]
    )
    expected = {
        bisect_left(sorted_suffixes, pair[0]): len(commonprefix(pair))
        for pair in adjacent_pairs
    }
    assert dict(lcp_df.collect()) == expected


@pytest.mark.parametrize("min_chars", [1, 12, 30])
def test_removed_runs_match_brute_force_and_reference_earlier_source(spark, min_chars):
    rng = random.Random(min_chars)
    line_pool = ["", "a", "b", "a short one", "a line of middling length", SENTENCE]
    texts = [
        "\n".join(
            rng.choice([*line_pool, str(rng.random())])
            for _ in range(rng.randrange(1, 15))
        )
        for _ in range(50)
    ]
    texts += [texts[3], "\n" * 15, "\n".join(["a", "b"] * 8)]
    result_df = remove_repeated_lines(
        make_documents_df(spark, enumerate(texts)), min_chars
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [
        (r.n_lines, r.n_removed, r.kept_text) for r in rows
    ] == brute_force_line_dedup(texts, min_chars)
    for row in rows:
        for start, stop, source_id, source_start in row.removed_runs:
            assert (source_id, source_start) < (row.doc_id, start)
            source_lines = texts[source_id].split("\n")[source_start:][: stop - start]
            assert source_lines == row.text.split("\n")[start:stop]


def test_short_header_and_footer_are_kept_only_in_first_document(spark):
    # The documents are synthetic test data.
    bodies = [f"opening {i}\n\nclosing {i}" for i in range(40)]
    texts = [f"Home\n{body}\nAll rights reserved." for body in bodies]
    first_row, *later_rows = (
        remove_repeated_lines(make_documents_df(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    assert (first_row.kept_text, first_row.removed_runs) == (texts[0], [])
    assert [row.kept_text for row in later_rows] == bodies[1:]
    assert all(row.removed_runs == [(0, 1, 0, 0), (4, 5, 0, 4)] for row in later_rows)


def test_default_removes_all_repeated_runs_with_non_blank_line(spark):
    rng = random.Random(2)
    line_pool = ["", "", "", " \t", "\r", "a", "b", "é", SENTENCE]
    texts = [
        "\n".join(
            rng.choice([*line_pool, str(rng.random())])
            for _ in range(rng.randrange(1, 15))
        )
        for _ in range(80)
    ]
    texts += [texts[3], "\n" * 15, "\n" * 15, "x", "\n\nx\n\n", "\nx\n\n\n"]
    rows = (
        remove_repeated_lines(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (r.n_lines, r.n_removed, r.kept_text) for r in rows
    ] == brute_force_line_dedup(texts, None)
    for row in rows:
        for start, stop, source_id, source_start in row.removed_runs:
            assert (source_id, source_start) < (row.doc_id, start)
            source_lines = texts[source_id].split("\n")[source_start:][: stop - start]
            assert source_lines == row.text.split("\n")[start:stop]


def test_long_duplicate_is_removed_as_one_maximal_run(spark):
    lines = [f"line {i} " + "x" * (1_200_000 if i == 7 else 9) for i in range(70)]
    texts = ["\n".join(lines), "\n".join(["mine", *lines[2:], "mine too"])]
    original, duplicate = (
        remove_repeated_lines(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert (original.kept_text, original.removed_runs) == (texts[0], [])
    assert (duplicate.kept_text, duplicate.removed_runs) == (
        "mine\nmine too",
        [(1, 69, 0, 2)],
    )


def test_edge_case_rows_are_unchanged_and_null_id_sorts_last(spark):
    rows = [*EDGE_CASE_ROWS, (None, SENTENCE), (9999, SENTENCE)]
    documents_df = with_clashing_columns(
        make_documents_df(spark, rows), "lines", "line", "start", "kept_text"
    )
    result_df = remove_repeated_lines(documents_df)
    result_rows = result_df.collect()
    expected = [*EDGE_CASE_ROWS, (None, ""), (9999, SENTENCE)]
    assert count_by_columns(result_rows, "doc_id", "kept_text") == count_by_columns(
        expected, 0, 1
    )
    assert {row.text: row.n_lines for row in result_rows if not row.text} == {
        None: 0,
        "": 1,
    }
    assert_extra_columns_preserved(result_rows)
    assert "Python" not in get_physical_plan(result_df)


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
