"""Test patience alignment against brute force, and license detection on injected notices."""

import random
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from talkmill.llm.license_templates import GRANTS, TEMPLATES, Template
from talkmill.llm.licenses import scan_licenses
from talkmill.llm.patience import align
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SENTENCE,
    assert_extra_columns_preserved,
    make_documents_df,
    count_by_columns,
    with_clashing_columns,
)


def collect_license_results(spark, texts, **options):
    return (
        scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_alignment_is_optimal_for_unique_words(text):
    increasing_lengths = (
        n
        for n in range(9)
        for subseq in combinations(text, n)
        if list(subseq) == sorted(subseq)
    )
    assert len(align(text, range(8))) == max(increasing_lengths)


@settings(deadline=None)
@given(st.text("abcde", max_size=30), st.text("abcde", max_size=30))
def test_alignments_pair_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(template, template)) == len(template)


def test_aligns_repeated_words_between_anchors():
    assert align("-t-A-t-B-t-", "tAtBt") == [(1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


def test_each_template_matches_only_its_own_license(spark):
    rows = collect_license_results(
        spark,
        [f"{SENTENCE}\n{template.text.upper()}\n{SENTENCE}" for template in TEMPLATES],
    )
    actual = [
        [(match.license, match.coverage) for match in row.licenses] for row in rows
    ]
    assert actual == [[(template.license, 1)] for template in TEMPLATES]


def test_reworded_grant_matches_partially_and_shuffled_grant_does_not_match(spark):
    words = GRANTS[0].text.split()
    reworded = ["// altered" if i % 10 == 9 else word for i, word in enumerate(words)]
    shuffled = random.Random(1).sample(words, len(words))
    reworded_row, shuffled_row = collect_license_results(
        spark, [" ".join(reworded), " ".join(shuffled)]
    )
    assert (
        reworded_row.license == "MIT"
        and 0.85 < reworded_row.licenses[0].coverage < 0.95
    )
    assert shuffled_row.licenses == []


def test_ignores_scattered_words_and_unknown_license_names(spark):
    scattered = f" {SENTENCE} ".join("Released under the MIT License".split())
    texts = [scattered, "Released under the Zed License", "Licensed under CC BY-NC 3.0"]
    assert [row.license for row in collect_license_results(spark, texts)] == [None] * 3


def test_reports_character_offsets_for_all_notices_in_long_text(spark):
    notices = ["All rights reserved"] * 2 + [
        "licensed under the “Apache License”, Version 2.0"
    ]
    text = "Ünïcödé " * 150_000 + "©" + ". — ".join(notices)
    (row,) = collect_license_results(spark, [text])
    assert [text[match.start : match.stop] for match in row.licenses] == notices
    assert row.license == "Apache-2.0"


def test_breaks_template_ties_by_license_name(spark):
    tied_templates = [
        Template("b", "", "use it freely"),
        Template("a", "", "use it freely"),
    ]
    (row,) = collect_license_results(
        spark, ["Use it freely!"], templates=[*tied_templates, Template("c", "", "")]
    )
    assert row.licenses == [("a", 1, 0, 13)]


def test_handles_edge_cases_and_empty_input(spark):
    result = scan_licenses(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS), "license")
    ).collect()
    assert count_by_columns(result, "doc_id", "text") == count_by_columns(
        EDGE_CASE_ROWS, 0, 1
    )
    assert all(row.license is None and row.licenses == [] for row in result)
    assert_extra_columns_preserved(result)
    assert collect_license_results(spark, []) == []
