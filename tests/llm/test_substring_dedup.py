"""Test substring dedup against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from talkmill.llm import substring_dedup
from talkmill.llm.substring_dedup import remove_repeated_passages
from talkmill.llm.words import rolling_hashes, split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_words,
    count_by_columns,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force(rows, window):
    words_per_doc = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for _, text in rows]
    ngrams_per_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = Counter()
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        duplicate_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id, len(words), len(removed_indices), kept_text] += 1
    return results


def make_overlapping_documents(seed, count=60):
    """Yield documents that mix random words with slices of one shared passage."""
    rng = random.Random(seed)
    shared_passage = random_words(rng, 400)
    for doc_id in range(count):
        words = []
        for start in rng.choices(range(400), k=rng.randrange(4)):
            words += (
                random_words(rng, rng.randrange(50))
                + shared_passage[start:][: rng.randrange(30, 45)]
            )
        yield doc_id, "".join(
            word + rng.choice([" ", " ", "\n", " \t "]) for word in words
        )


@pytest.mark.parametrize("window", [1, 5, 35])
def test_dedup_matches_brute_force_on_edge_cases_and_long_texts(spark, window):
    long_text = " ".join(random_words(random.Random(0), 120_000))
    rows = [
        *make_overlapping_documents(window),
        *EDGE_CASE_ROWS,
        (100, long_text),
        (101, long_text[-400:]),
        (102, "ha " * 500),
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, rows), "N_WORDS", "text_hash", "bucket"
    )
    result = remove_repeated_passages(documents_df, window).collect()
    assert count_by_columns(result, *COLUMNS) == brute_force(rows, window)
    assert_extra_columns_preserved(result)


def test_passage_one_word_shorter_than_window_is_kept(spark):
    words = [f"w{i}" for i in range(80)]
    texts = [words, ["x", *words[:34], "y"], ["z", *words[40:75]]]
    result = remove_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    spans = {row.doc_id: row.removed_spans for row in result}
    assert spans == {0: [(40, 75)], 1: [], 2: [(1, 36)]}


def test_hash_collisions_and_early_dispatch_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "rolling_hashes", lambda *args: rolling_hashes(*args) % 7
    )
    monkeypatch.setattr(substring_dedup, "_BYTES_PER_DISPATCH", 1)
    rows = list(make_overlapping_documents(seed=9))
    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert count_by_columns(result, *COLUMNS) == brute_force(rows, 35)


def test_windows_with_hot_minimiser_are_spread_across_buckets(spark):
    rng = random.Random(4)
    boilerplate = random_words(rng, 32)
    texts = [
        " ".join(random_words(rng, 2) + boilerplate + random_words(rng, 2))
        for _ in range(900)
    ]
    rows = list(enumerate(texts + texts[:50]))
    documents_df = make_documents_df(spark, rows)
    partitioner = substring_dedup._build_balanced_partitioner(documents_df, 35)
    buckets = partitioner.super_kmers(split_words([text.encode() for text in texts]))[
        -1
    ]
    assert np.bincount(buckets).max() < len(buckets) / 10
    assert count_by_columns(
        remove_repeated_passages(documents_df).collect(), *COLUMNS
    ) == brute_force(rows, 35)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_input_without_full_window(spark, rows):
    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert count_by_columns(result, *COLUMNS) == brute_force(rows, 35)
