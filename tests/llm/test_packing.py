"""Test bin-packing plans against exhaustive search, and packed sequences against the tokenizer."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talkmill.llm.bin_plan import best_fit_decreasing, fix_dominant_bins, plan_bins
from talkmill.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from talkmill.llm.vocabularies import WORD_BPE, TextEncoder, resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_words,
    count_by_columns,
    with_clashing_columns,
)

LENGTHS = st.lists(st.integers(1, 30), max_size=9)
FRAGMENTS = [
    *"Aa.,'s 1!\n\v\x1c\x85\xa0\0ÉΣİJ東🙂",
    "̌",
    "The",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


@cache
def brute_force_min_bins(lengths, rooms=()):
    if not lengths:
        return len(rooms)
    placements = [(*rooms, 30 - lengths[0])]
    placements += [
        (*rooms[:i], free - lengths[0], *rooms[i + 1 :]) for i, free in enumerate(rooms)
    ]
    return min(
        brute_force_min_bins(lengths[1:], tuple(sorted(p)))
        for p in placements
        if min(p) >= 0
    )


def get_bin_loads(plan):
    return sorted(
        sum(Counter(contents).elements())
        for copies, contents in plan
        for _ in range(copies)
    )


@cache
def load_encoders(name):
    return TextEncoder(resolve_vocabulary_path(name)), Tokenizer.from_file(
        resolve_vocabulary_path(name)
    )


@settings(max_examples=600, deadline=None)
@given(LENGTHS)
def test_reduction_preserves_items_and_optimal_bin_count(lengths):
    fixed_bins, remaining_counts = fix_dominant_bins(Counter(lengths), 30)
    placed = [
        n
        for copies, contents in fixed_bins
        for n in [*Counter(contents).elements()] * copies
    ]
    unplaced = tuple(Counter(remaining_counts).elements())
    assert (
        sorted([*placed, *unplaced]) == sorted(lengths)
        and max(get_bin_loads(fixed_bins), default=0) <= 30
    )
    assert len(get_bin_loads(fixed_bins)) + brute_force_min_bins(
        unplaced
    ) == brute_force_min_bins(tuple(lengths))


def test_reduction_fixes_bins_of_one_two_and_three_items():
    fixed_bins, remaining_counts = fix_dominant_bins(
        {95: 2, 70: 1, 30: 1, 45: 1, 28: 1, 26: 1}, 100
    )
    assert (
        fixed_bins == [(2, {95: 1}), (1, {70: 1, 30: 1}), (1, {45: 1, 28: 1, 26: 1})]
        and not remaining_counts
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_bulk_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        if best_load := max((load for load in loads if load + length <= 30), default=0):
            loads.remove(best_load)
        loads.append(best_load + length)
    assert get_bin_loads(best_fit_decreasing(Counter(lengths), 30)) == sorted(loads)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(1)
    counts = {
        length: rng.randrange(10**10 // (length + 99)) + 1 for length in range(1, 4097)
    }
    plan = plan_bins(counts, 4096)
    assert sum(len(bins.contents) for bins in plan) < 100_000
    total_tokens = sum(length * count for length, count in counts.items())
    assert sum(bins.copies for bins in plan) < 1.001 * total_tokens / 4096


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_tokenizer_ids(name, texts):
    encoder, tokenizer = load_encoders(name)
    actual = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected
    assert encoder.by_word == (name == WORD_BPE)


def test_packed_sequences_round_trip_all_documents(spark):
    rng, capacity = random.Random(2), 512
    rows = [(n, " ".join(random_words(rng, rng.randrange(90)))) for n in range(150)]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "a " * 511),
        (201, "a " * 512),
        (202, "Very long. " * 200_000),
    ]
    rows += [(300 + i, "one hot length") for i in range(300)]
    documents_df = with_clashing_columns(
        make_documents_df(spark, rows), "ids", "piece", "length"
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(documents_df, capacity=capacity), capacity
    )
    sequences = assemble_sequences(packed_df).collect()
    actual = Counter()
    for sequence in sequences:
        ids, end_offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, length, doc_id, piece in sequence.pieces:
            assert offset == end_offset
            end_offset += length
            actual[doc_id, piece, *ids[offset:end_offset]] += 1
        assert end_offset == len(ids) <= capacity

    expected, total_tokens = Counter(), 0
    for doc_id, text in rows:
        ids = [
            *load_encoders(WORD_BPE)[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            1,
        ]
        starts, total_tokens = range(0, len(ids), capacity), total_tokens + len(ids)
        expected.update(
            (doc_id, n, *ids[start : start + capacity])
            for n, start in enumerate(starts)
        )
    assert actual == expected
    assert len(sequences) <= total_tokens / capacity + 2


def test_placement_is_independent_of_partitioning_and_extra_columns(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 * 9 + 1 AS length"
    )
    repartitioned_df = with_clashing_columns(
        pieces_df.repartition(5), "number", "offset", "_block"
    )
    expected = pack_pieces(pieces_df, 64).collect()
    actual = pack_pieces(repartitioned_df, 64).collect()
    placement_columns = ("doc_id", "sequence_id", "offset")
    assert count_by_columns(expected, *placement_columns) == count_by_columns(
        actual, *placement_columns
    )
    assert_extra_columns_preserved(actual)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(tokenize_into_pieces(make_documents_df(spark, []))).collect() == []
    )
    for length in ("bigint(NULL)", "4097"):
        with pytest.raises(ValueError, match="between 1 and 4096"):
            pack_pieces(
                spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, {length} AS length")
            )
