"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from talkmill.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_words,
    with_clashing_columns,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {bits for _, bits in fingerprints}
    components = connected_components(
        distinct, pairs_within_hamming_distance(distinct, 4)
    )
    results = Counter()
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, bits in fingerprints
            if bits in components[fingerprint] and other_id is not None
        ]
        results[doc_id, f"{fingerprint:016x}", min(member_ids, default=None)] += 1
    return results


def make_near_duplicate_chains():
    """Build chains in which consecutive texts differ by one word, plus many copies of one text."""
    rng, texts = random.Random(2), []
    for length in (3, 30, 300, 900):
        words = random_words(rng, length)
        for _ in range(25):
            words[rng.randrange(length)] = str(rng.random())
            texts.append(" ".join(words))
    return [*enumerate(texts), *((500 + i, "A hot text") for i in range(200))]


def test_groups_match_brute_force_on_edge_cases_and_long_texts(spark):
    long_text = " ".join(random_words(random.Random(0), 100_000))
    rows = [*make_near_duplicate_chains(), *EDGE_CASE_ROWS, (400, long_text)]
    documents_df = with_clashing_columns(
        make_documents_df(spark, rows), "bits", "fingerprint", "component"
    )
    groups = group_near_duplicates(documents_df).collect()
    assert Counter(map(tuple, groups)) == brute_force(rows)
    assert (
        len({row.component_id for row in groups})
        < len({row.fingerprint for row in groups}) - 20
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_pairwise_comparison(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for n_variable_bits in (6, 9, 20, 64, 64, 64):
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_variable_bits
        )
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randrange(7))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "bits bigint"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance).collect()
    expected = pairs_within_hamming_distance(fingerprints, distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, expected))
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, expected
    )


def test_dense_cluster_is_connected_by_sparse_unique_edges(spark):
    edges = build_fingerprint_edges(spark.range(1024).toDF("bits")).collect()
    assert (
        len(set(edges))
        == len(edges)
        < len(pairs_within_hamming_distance(range(1024), 4)) / 10
    )
    assert len(connected_components(range(1024), edges)[0]) == 1024


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [*make_near_duplicate_chains(), *EDGE_CASE_ROWS]
    deduped_rows = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows), "leader")
    ).collect()
    fingerprints = {reference_simhash(text) for _, text in rows}
    components = connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 4)
    )
    retained_components = [
        components[reference_simhash(row.text)] for row in deduped_rows
    ]
    assert Counter(retained_components) == Counter(set(components.values()))
    assert {row.doc_id for row in deduped_rows} == {
        component_id for _, _, component_id in brute_force(rows)
    }
    assert_extra_columns_preserved(deduped_rows)


def test_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
