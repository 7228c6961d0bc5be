"""Language identification using one interpolated Kneser-Ney character model per language.

Spark counts character n-grams in all labelled text and estimates the models from the counts (Chen
and Goodman, 1998). Every n-gram is stored as a multiplicative factor of the probabilities it
contributes to. Cross-entropy is therefore a sum over the stored n-grams, so models of any size can
be applied one bounded-size block at a time. Each block holds sorted hash arrays that tasks binary
search. The predicted language is the one with the lowest per-character cross-entropy. A 10%
holdout of the labelled texts is used to calibrate the confidence and the entropy threshold above
which a text is rejected.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmill.llm.documents import get_unused_column_prefix, with_struct_fields
from talkmill.llm.tasks import (
    apply_text_udf,
    broadcast_by_value,
    slice_batches,
    get_utf8_texts,
)
from talkmill.llm.words import SPACE, build_letter_table, extract_letter_words, mix64
from talkmill.sources.scratch import materialize

UNDETERMINED = "und"

# Each n-gram and each context adds 16 bytes to the broadcast.
NGRAMS_PER_BLOCK = 1 << 20

_IS_HOLDOUT = "pmod(xxhash64(text), 10) = 0"
_INVERSE_TEMPERATURE_GRID = tuple(2.0 ** (step / 2) for step in range(-8, 5))
_SLICE_BYTES = 2 << 20


class HashArray(NamedTuple):
    """A map from 64-bit hashes to numbers, stored as two parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a sorted, deduplicated map. Entries with the same hash must have the same value."""
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(unique_hashes, values[first_indices])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash, returning ``default`` for missing ones."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class ModelBlock:
    """Per-language n-gram gains and backoff weights for a subset of contexts."""

    order: int
    letters: np.ndarray
    tables: dict[str, tuple[HashArray, HashArray]]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return this block's factor of P(last character | context), by language and n-gram."""
        factors = np.ones((len(self.tables), len(ngrams)))
        for start in reversed(range(self.order)):
            suffixes, suffix_indices = np.unique_inverse(
                _hash_ngrams(ngrams[:, start:])
            )
            contexts, context_indices = np.unique_inverse(
                _hash_ngrams(ngrams[:, start:-1])
            )
            for lang_factors, (gains, backoff_weights) in zip(
                factors, self.tables.values()
            ):
                lang_factors *= backoff_weights.get(contexts, 1)[context_indices]
                lang_factors *= gains.get(suffixes, 1)[suffix_indices]
        return factors

    def cross_entropies(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return this block's bits per character by text and language, and the character counts."""
        ngrams, ngram_indices, lengths = _extract_char_ngrams(
            texts, self.letters, self.order
        )
        bits = np.zeros((len(self.tables), len(texts)))
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        for lang_bits, ngram_bits in zip(bits, -np.log2(self.probabilities(ngrams))):
            lang_bits[lengths > 0] = np.add.reduceat(
                ngram_bits.take(ngram_indices), starts
            )
        return bits.T / np.maximum(lengths, 1)[:, None], lengths


@dataclass(frozen=True)
class CharacterModels:
    """N-gram models whose ``estimates`` are in a scratch table, deleted on application exit."""

    order: int
    letters: np.ndarray
    languages: list[str]
    estimates: DataFrame
    n_blocks: int

    def block(self, block_idx: int) -> ModelBlock:
        """Collect one block to the driver. A context and all its n-grams share a single block."""
        block_expr = (
            f"pmod(xxhash64(lang, left(gram, length(gram) - 1)), {self.n_blocks:d})"
        )
        block_df = self.estimates.where(f"{block_expr} = {block_idx:d}")
        block_pdf = (
            block_df.withColumn("gram", F.lpad("gram", self.order, "\0"))
            .toArrow()
            .to_pandas()
        )
        indices_by_lang = block_pdf.groupby("lang").indices
        tables = {}
        for lang in self.languages:
            lang_pdf = block_pdf.iloc[indices_by_lang.get(lang, [])]
            code_points = np.frombuffer(
                "".join(lang_pdf["gram"]).encode("utf-32-le"), "<u4"
            )
            ngrams = code_points.reshape(-1, self.order)
            tables[lang] = (
                HashArray.of(_hash_ngrams(ngrams), lang_pdf["gain"].to_numpy()),
                HashArray.of(
                    _hash_ngrams(ngrams[:, :-1]), lang_pdf["leftover"].to_numpy()
                ),
            )
        return ModelBlock(self.order, self.letters, tables)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models and their calibration parameters."""

    models: CharacterModels
    entropy_limits: dict[str, float]
    sharpness: float


def train_language_identifier(
    documents: DataFrame,
    order: int = 4,
    rejection_rate: float = 0.01,
    block_grams: int = NGRAMS_PER_BLOCK,
) -> LanguageIdentifier:
    """Train on each row's full ``text`` and ``lang`` label, skipping rows where either is null.

    Texts are normalized to lowercase, letter-only words. Roughly the fraction ``rejection_rate``
    of texts in a trained language will be rejected. About ``block_grams`` n-grams are broadcast at
    a time. Each additional block costs one pass over the texts and affects results only through
    floating-point rounding.
    """
    if block_grams < 1:
        raise ValueError("A block needs at least one n-gram")
    spark = documents.sparkSession
    letters = build_letter_table()
    labelled_df = documents.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    count_fn = partial(_count_ngrams, broadcast_by_value(spark, letters), order)
    counts_df = (
        labelled_df.selectExpr("*", f"{_IS_HOLDOUT} AS held_back")
        .mapInArrow(
            count_fn, "lang string, held_back boolean, gram string, count bigint"
        )
        .groupBy("lang", "gram")
        .agg(
            F.expr("sum(count) AS count"),
            F.expr("sum(IF(held_back, 0, count)) AS early"),
        )
    )
    counts_df = materialize(counts_df, "character-grams")
    train_counts_df = counts_df.selectExpr("lang", "gram", "early AS count").where(
        "count > 0"
    )
    calibration_models, final_models = (
        _persist_models(
            _to_backoff_factors(_estimate_kneser_ney(df, order), order, letters),
            order,
            letters,
            block_grams,
        )
        for df in (train_counts_df, counts_df.drop("early"))
    )
    limits, sharpness = _calibrate(
        calibration_models, labelled_df.where(_IS_HOLDOUT), rejection_rate
    )
    return LanguageIdentifier(final_models, limits, sharpness)


def identify_language(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add ``best_lang``, ``cross_entropy``, ``confidence``, ``rejected`` and ``language`` columns.

    A text is ``rejected`` if its cross-entropy exceeds the best language's threshold, in which
    case ``language`` is ``und``. If the text is null or has no letters, or no languages were
    trained, it is rejected with ``best_lang`` set to ``und`` and confidence 0. Ties go to the
    language that sorts first. Each row's result depends only on its full text. Empty input
    returns no rows.
    """
    models = identifier.models
    predict_fn = partial(
        _predict_languages,
        models.languages,
        identifier.entropy_limits,
        identifier.sharpness,
    )
    schema = (
        "best_lang string, cross_entropy double, confidence double, rejected boolean"
    )
    predictions_df = _apply_models(documents, models, predict_fn, schema)
    return predictions_df.withColumn(
        "language", F.expr(f"IF(rejected, '{UNDETERMINED}', best_lang)")
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes = mix64(hashes + code_points)
    return hashes


def _extract_char_ngrams(
    texts: list[bytes], letters: np.ndarray, order: int
) -> tuple[np.ndarray, ...]:
    """Extract dictionary-encoded character n-grams.

    Returns the distinct n-grams, the index of the n-gram ending at each character, and each
    text's character count.
    """
    code_points, offsets = extract_letter_words(texts, letters)
    lengths = np.diff(offsets)
    # Pad between texts with spaces so that no context extends into the previous text.
    padded = np.insert(code_points, np.repeat(offsets, order), SPACE)
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    starts = np.arange(len(code_points)) + np.repeat(
        np.arange(len(texts)) * order + 1, lengths
    )
    hashes = np.zeros(len(windows), np.uint64)
    for column, multiplier in zip(
        windows.T, mix64(np.arange(1, order + 1, dtype=np.uint64))
    ):
        hashes += column * multiplier
    encoded = pa.array(hashes[starts]).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    unique_ngram_starts = np.empty(len(encoded.dictionary), np.intp)
    unique_ngram_starts[ngram_indices] = starts
    return windows[unique_ngram_starts], ngram_indices, lengths


def _count_ngrams(
    letters: Broadcast, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        texts_by_key = defaultdict(list)
        group_keys = zip(batch["lang"].to_pylist(), batch["held_back"].to_pylist())
        for key, text in zip(group_keys, get_utf8_texts(batch)):
            texts_by_key[key].append(text)
        for (lang, is_holdout), texts in texts_by_key.items():
            ngrams, ngram_indices, _ = _extract_char_ngrams(texts, letters.value, order)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "held_back": pa.repeat(is_holdout, len(ngrams)),
                    "gram": pa.array(ngrams.ravel().view(f"<U{order}"), pa.string()),
                    "count": np.bincount(ngram_indices),
                }
            )


def _estimate_kneser_ney(counts_df: DataFrame, order: int) -> DataFrame:
    """Estimate discounted probabilities (``share``) and context backoff weights (``leftover``).

    Covers n-grams of every order. Lower orders use continuation counts: the number of distinct
    characters observed before the n-gram.
    """
    continuation_counts_df = (
        counts_df.selectExpr(
            "lang", f"explode(sequence(1, {order:d})) AS start", "gram"
        )
        .selectExpr("lang", "substring(gram, start) AS longer")
        .where("length(longer) > 1")
        .distinct()
        .groupBy("lang", F.expr("substring(longer, 2) AS gram"))
        .count()
    )
    ngrams_df = counts_df.unionByName(continuation_counts_df).withColumn(
        "length", F.length("gram")
    )
    ngrams_df = materialize(ngrams_df, "continuations")
    # Ney's discount estimate from n-grams seen once and twice, kept strictly between 0 and 1.
    n1_expr = "(count_if(count = 1) + 1)"
    n2_expr = "(count_if(count = 2) + 1)"
    discounts_df = ngrams_df.groupBy("lang", "length").agg(
        F.expr(f"{n1_expr} / ({n1_expr} + 2 * {n2_expr}) AS discount")
    )
    context_window = "PARTITION BY lang, left(gram, length - 1)"
    return (
        # Broadcast the discounts: one row per language and length is too few keys to shuffle on.
        ngrams_df.join(F.broadcast(discounts_df), ["lang", "length"])
        .selectExpr(
            "*", f"(count - discount) / sum(count) OVER ({context_window}) AS share"
        )
        .selectExpr(
            "lang",
            "gram",
            "share",
            f"1 - sum(share) OVER ({context_window}) AS leftover",
        )
    )


def _to_backoff_factors(
    estimates_df: DataFrame, order: int, letters: np.ndarray
) -> DataFrame:
    """Factorize ``share + leftover * lower`` as ``gain * leftover * lower``.

    ``lower`` is the probability under the next lower order. Unigrams back off to a uniform
    distribution over characters, which is folded into the empty context's ``leftover``.
    """
    estimates_df = materialize(estimates_df, "shares")
    order_dfs = []
    for length in range(1, order + 1):
        order_df = estimates_df.where(F.length("gram") == length)
        order_df = order_df.withColumn("ending", F.expr("substring(gram, 2)"))
        if order_dfs:
            lower_prob_expr = "share + leftover * lower AS lower"
            lower_order_df = order_dfs[-1].selectExpr(
                "lang", "gram AS ending", lower_prob_expr
            )
            order_dfs.append(order_df.join(lower_order_df, ["lang", "ending"]))
        else:
            uniform_backoff_cols = {
                "leftover": F.col("leftover") / len(letters),
                "lower": F.lit(1.0),
            }
            order_dfs.append(order_df.withColumns(uniform_backoff_cols))
    gain_expr = "1 + share / (leftover * lower) AS gain"
    return reduce(DataFrame.unionByName, order_dfs).selectExpr(
        "lang", "gram", gain_expr, "leftover"
    )


def _persist_models(
    estimates_df: DataFrame, order: int, letters: np.ndarray, block_grams: int
) -> CharacterModels:
    estimates_df = materialize(estimates_df, "character-models")
    ngram_counts = dict(estimates_df.groupBy("lang").count().collect())
    n_blocks = max(-(-sum(ngram_counts.values()) // block_grams), 1)
    return CharacterModels(order, letters, sorted(ngram_counts), estimates_df, n_blocks)


def _apply_models(
    documents: DataFrame,
    models: CharacterModels,
    judge: Callable,
    schema: str,
    *others: Column,
) -> DataFrame:
    """Score against all blocks and add the output of ``judge(texts, entropies, lengths, *others)``.

    ``schema`` describes the added columns. Every block except the last materializes a running
    entropy sum per distinct text, and a single join attaches those sums to the documents.
    """
    spark = documents.sparkSession
    entropy_col = get_unused_column_prefix(documents)
    join_key = f"{entropy_col}_key"
    digest = F.expr("unhex(sha2(coalesce(string(text), ''), 256))")
    totals_df = None
    for block_idx in range(models.n_blocks - 1):
        block = broadcast_by_value(spark, models.block(block_idx))
        scores_col = apply_text_udf(
            partial(_score_block, block), "part array<double>", slice_bytes=_SLICE_BYTES
        )
        scores_df = (
            documents.select(digest, scores_col["part"])
            .toDF(join_key, "part")
            .dropDuplicates([join_key])
        )
        if totals_df is not None:
            scores_df = scores_df.join(totals_df, join_key).select(
                join_key, F.zip_with(entropy_col, "part", lambda a, b: a + b)
            )
        totals_df = materialize(scores_df.toDF(join_key, entropy_col), "entropies")
        block.destroy()
    if totals_df is None:
        input_df = documents.withColumn(
            entropy_col, F.array_repeat(F.lit(0.0), len(models.languages))
        )
    else:
        input_df = documents.join(totals_df, digest == F.col(join_key), "left")
    final_score_fn = partial(
        _score_final_block,
        broadcast_by_value(spark, models.block(models.n_blocks - 1)),
        judge,
    )
    result_col = apply_text_udf(
        final_score_fn, schema, F.col(entropy_col), *others, slice_bytes=_SLICE_BYTES
    )
    return with_struct_fields(input_df, result_col).drop(join_key, entropy_col)


def _score_block(block: Broadcast, texts: list[bytes]) -> list:
    return [block.value.cross_entropies(texts)[0].tolist()]


def _score_final_block(
    block: Broadcast, judge: Callable, texts: list[bytes], earlier: list, *others: list
) -> Iterable:
    entropies, lengths = block.value.cross_entropies(texts)
    return judge(texts, entropies + np.array(earlier), lengths, *others)


def _calibrate(
    models: CharacterModels, holdout_df: DataFrame, rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return entropy thresholds for the languages in the holdout set, and the softmax sharpness.

    Each threshold is the language's mean entropy plus a shared margin that covers all but
    ``rejection_rate`` of the texts. The sharpness (inverse temperature) is chosen by grid search
    to minimize log loss on the true labels.
    """
    stats_fn = partial(_compute_calibration_stats, models.languages)
    schema = "own double, entropies array<double>, characters bigint"
    stats_df = _apply_models(holdout_df, models, stats_fn, schema, F.col("lang"))
    stats_df = stats_df.where("own IS NOT NULL AND characters > 0").drop("text")
    stats_df = materialize(stats_df, "calibration")
    means_df = stats_df.groupBy("lang").agg(F.expr("round(avg(own), 6) AS mean"))
    # Round so that the exact percentile only has to hold a few thousand distinct values.
    percentile_expr = (
        f"percentile(ceil((own - mean) * 100) / 100, {1 - rejection_rate:f})"
    )
    joined_df = stats_df.join(
        F.broadcast(means_df), "lang"
    )  # One mean per trained language.
    margin, *losses = joined_df.selectExpr(
        percentile_expr, *map(_build_log_loss_expr, _INVERSE_TEMPERATURE_GRID)
    ).first()
    if margin is None:
        return {}, 1.0
    limits = {lang: mean + margin for lang, mean in means_df.collect()}
    return limits, _INVERSE_TEMPERATURE_GRID[np.argmin(np.round(losses, 6))]


def _build_log_loss_expr(sharpness: float) -> str:
    def build_logit_expr(entropy_expr: str) -> str:
        return (
            f"{sharpness}D * sqrt(characters) * (array_min(entropies) - {entropy_expr})"
        )

    normalizer_expr = f"aggregate(entropies, 0D, (total, entropy) -> total + exp({build_logit_expr('entropy')}))"
    return f"sum(ln({normalizer_expr}) - {build_logit_expr('own')})"


def _compute_calibration_stats(
    languages: list[str],
    texts: list[bytes],
    scores: np.ndarray,
    lengths: np.ndarray,
    langs: list,
) -> list:
    entropies = scores.tolist()
    true_lang_entropies = [
        dict(zip(languages, row)).get(lang) for row, lang in zip(entropies, langs)
    ]
    return [true_lang_entropies, entropies, lengths]


def _predict_languages(
    languages: list[str],
    limits: dict[str, float],
    sharpness: float,
    texts: list[bytes],
    scores: np.ndarray,
    lengths: np.ndarray,
) -> Iterable[tuple]:
    results = []
    for text, entropies, length in zip(texts, scores, lengths):
        if not languages or not any(map(str.isalpha, text.decode(errors="replace"))):
            results.append((UNDETERMINED, None, 0.0, True))
            continue
        best_lang = languages[entropies.argmin()]
        min_entropy = entropies.min()
        exp_logits = np.exp(sharpness * np.sqrt(length) * (min_entropy - entropies))
        rejected = min_entropy > limits.get(best_lang, np.inf)
        results.append((best_lang, min_entropy, 1 / exp_logits.sum(), bool(rejected)))
    return zip(*results)
