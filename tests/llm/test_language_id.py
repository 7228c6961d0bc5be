"""Test character n-gram models against a Kneser-Ney reference, and language ID on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from talkmill.llm.language_id import identify_language, train_language_identifier
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    count_by_columns,
    with_clashing_columns,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "aa": "ka ki lo mu ta ne",
    "bb": "ak ik ol um at en",
    "cc": "жа ши ро 山 川 ñé",
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def random_text(rng, syllables, n_words):
    units = syllables.split()
    return " ".join(
        "".join(rng.choices(units, k=rng.randrange(1, 4))) for _ in range(n_words)
    )


def make_labelled_texts(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (n, random_text(rng, SYLLABLES[lang], 30), lang)
        for n, lang in enumerate(languages)
    ]


def reference_cross_entropy(training_texts, text, order):
    def extract_ngrams(document):
        padded = f"{' ' * (order - 1)}{document} "
        return [padded[i : i + order] for i in range(len(document) + 1)]

    counts = {
        order: Counter(
            ngram for document in training_texts for ngram in extract_ngrams(document)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def estimate_probability(ngram):
        if not ngram:
            return 1 / 0x110000
        ngram_counts = counts[len(ngram)]
        backoff_prob = estimate_probability(ngram[1:])
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
        )
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return backoff_prob
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        ) / sum(context_counts)

    return -sum(
        math.log2(estimate_probability(ngram)) for ngram in extract_ngrams(text)
    ) / len(extract_ngrams(text))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = make_labelled_texts(seed=1, count=1500)
    rows += [rows[0], (None, None, "dd"), (1, "12 + 3", "ee"), (2, "no label", None)]
    documents_df = with_clashing_columns(
        spark.createDataFrame(rows, LABELLED_SCHEMA), "held_back", "own"
    )
    return train_language_identifier(documents_df)


@pytest.mark.parametrize("order", [1, 4])
def test_cross_entropies_match_kneser_ney_reference(spark, order):
    rows = make_labelled_texts(seed=3, count=12)
    training_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    models = train_language_identifier(training_df, order).models.block(0)
    texts = ["kaki lomu", "akik z 山川", "q"]
    entropies, _ = models.cross_entropies([text.encode() for text in texts])
    for lang, actual in zip(models.tables, entropies.T, strict=True):
        training_texts = [text for _, text, label in rows if label == lang]
        assert actual == pytest.approx(
            [reference_cross_entropy(training_texts, text, order) for text in texts]
        )


def test_stores_every_ngram(spark):
    # Synthetic text of random letters produces many distinct n-grams.
    text = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    training_df = spark.createDataFrame([(1, text, "aa")], LABELLED_SCHEMA)
    ngram_table, _ = train_language_identifier(training_df).models.block(0).tables["aa"]
    padded = f"   {text} "
    ngrams = {
        padded[i + offset : i + 4] for i in range(len(text) + 1) for offset in range(4)
    }
    assert len(ngram_table.hashes) == len(ngrams)


def test_multi_block_model_probabilities_sum_to_one(spark):
    training_df = spark.createDataFrame(
        make_labelled_texts(seed=3, count=12), LABELLED_SCHEMA
    )
    models = train_language_identifier(training_df, order=2, block_grams=40).models
    assert models.n_blocks > 1
    ngrams = np.column_stack([np.full(0x110000, ord("k")), np.arange(0x110000)]).astype(
        np.uint32
    )
    factors = (
        models.block(block_id).probabilities(ngrams)
        for block_id in range(models.n_blocks)
    )
    assert math.prod(factors).sum(axis=1) == pytest.approx(1)


def test_multi_block_model_matches_single_block_model(spark):
    rows = [*make_labelled_texts(seed=3, count=40), (40, "q", "dd")]
    training_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    single_block, multi_block = (
        train_language_identifier(training_df, block_grams=n) for n in (1 << 20, 500)
    )
    assert single_block.models.n_blocks == 1 and multi_block.models.n_blocks > 2
    assert multi_block.entropy_limits and multi_block.entropy_limits == pytest.approx(
        single_block.entropy_limits
    )
    texts = ["kaki lomu", "akik z 山川", "q", "q"]
    documents_df = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *enumerate(texts)]), "part"
    )
    expected, actual = (
        identify_language(documents_df, model).sort("doc_id", "text").collect()
        for model in (single_block, multi_block)
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row.asDict() == pytest.approx(expected_row.asDict(), abs=1e-9)
        if row.text in texts:
            training_texts = [text for _, text, label in rows if label == row.best_lang]
            assert row.cross_entropy == pytest.approx(
                reference_cross_entropy(training_texts, row.text, 4)
            )


def test_identifies_held_out_texts_with_low_rejection_rate(spark, identifier):
    held_out_df = spark.createDataFrame(
        make_labelled_texts(seed=2, count=600), LABELLED_SCHEMA
    )
    rows = identify_language(held_out_df, identifier).collect()
    assert all(row.best_lang == row.lang and 0.9 < row.confidence <= 1 for row in rows)
    assert sum(row.rejected for row in rows) < 0.05 * len(rows)


def test_rejects_unknown_language(spark, identifier):
    rng = random.Random(7)
    unknown_lang_df = make_documents_df(
        spark, [(n, random_text(rng, "klo tum ia eek nn", 30)) for n in range(50)]
    )
    rows = identify_language(unknown_lang_df, identifier).collect()
    assert all(row.language == "und" and row.best_lang in SYLLABLES for row in rows)


def test_handles_edge_cases_and_scores_long_text_in_full(spark, identifier):
    rng = random.Random(8)
    long_text = f"{random_text(rng, SYLLABLES['aa'], 100_000)} {random_text(rng, SYLLABLES['bb'], 400_000)}"
    rows = [*EDGE_CASE_ROWS, (1, long_text), (2, "12 ² Ⅷ ́ _"), (3, "KAKI LOMU")]
    documents_df = with_clashing_columns(
        make_documents_df(spark, rows), "language", "Confidence"
    )
    result = identify_language(documents_df, identifier).collect()
    assert count_by_columns(result, "doc_id", "text") == count_by_columns(rows, 0, 1)
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.best_lang in {1: ["bb"], 3: ["aa"]}.get(row.doc_id, SYLLABLES)
        else:
            assert (row.best_lang, row.confidence, row.rejected) == ("und", 0, True)
    assert_extra_columns_preserved(result)
    assert identify_language(make_documents_df(spark, []), identifier).collect() == []


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], ("und", 0)), ([(1, "abc", "y"), (2, "abc", "x")], ("x", 0.5))],
)
def test_handles_empty_training_set_and_tied_languages(spark, training, expected):
    identifier = train_language_identifier(
        spark.createDataFrame(training, LABELLED_SCHEMA)
    )
    row = identify_language(make_documents_df(spark, [(1, "abc")]), identifier).first()
    assert (row.best_lang, row.confidence) == expected
