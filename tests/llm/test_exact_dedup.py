"""Test exact deduplication against a brute-force comparison of full texts."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from talkmill.llm.exact_dedup import (
    build_chunk_recipes,
    split_content_chunks,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_physical_plan,
    random_words,
    with_clashing_columns,
)


def random_prose(seed, n_sentences):
    rng = random.Random(seed)
    return "".join(
        " ".join(random_words(rng, 6)) + rng.choice(".\n") for _ in range(n_sentences)
    )


def make_corpus():
    long_text = random_prose(0, 20_000)
    first = random_prose(1, 40)
    second = random_prose(2, 40)
    texts = [
        long_text,
        long_text,
        f"{long_text}!",
        first + second,
        second + first,
        first + first,
        "." * 3000,
    ]
    texts += [
        first,
        first.upper(),
        f"{first} ",
        "x" * 5000,
        "x" * 5001,
        *["a hot text."] * 300,
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    results = Counter()
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        results.update(
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )
    return results


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_groups_match_brute_force_even_when_chunk_hashes_collide(spark, hash_bits):
    rows = make_corpus()
    documents_df = with_clashing_columns(
        make_documents_df(spark, rows), "recipe", "kept", "cuts", "clauses"
    )
    groups_df = group_exact_duplicates(documents_df, hash_bits=hash_bits)
    assert Counter(map(tuple, groups_df.collect())) == brute_force_dedup(rows)


def test_chunking_is_lossless_and_mostly_stable_after_insertion(spark):
    text = random_prose(3, 800)
    rows = [(1, text), (2, f"Something new. {text}"), (3, "🙂" * 3000), (4, "")]
    chunks = defaultdict(list)
    for row in (
        split_content_chunks(make_documents_df(spark, rows)).orderBy("place").collect()
    ):
        chunks[row.doc_id].append(row.chunk)
    assert {doc_id: "".join(parts) for doc_id, parts in chunks.items()} == dict(rows)
    assert len(chunks[1]) > 50 and len(set(chunks[1]) - set(chunks[2])) <= 2


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [(1, "a"), (2, "a"), *EDGE_CASE_ROWS]
    deduplicated = drop_exact_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        r[0] for r in brute_force_dedup(rows) if r[3]
    )
    assert_extra_columns_preserved(deduplicated)


def test_chunk_recipes_use_no_python_udfs(spark):
    plan = get_physical_plan(
        build_chunk_recipes(spark.range(9).selectExpr("id AS doc_id", "'a' AS text"))
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_empty_input(spark):
    assert group_exact_duplicates(make_documents_df(spark, [])).collect() == []
