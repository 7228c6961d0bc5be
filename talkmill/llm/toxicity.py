"""Grade document toxicity using cumulative-link ordinal regression on hashed words and stems.

Spark draws a bounded sample of the labelled documents and runs feature selection on it. The model
is fitted on the few discriminative features, then scores every document without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmill.llm.documents import with_struct_fields
from talkmill.llm.ordinal_regression import (
    SparseRows,
    compute_exceedance_probability,
    fit_cumulative_logit,
)
from talkmill.llm.tasks import (
    apply_text_udf,
    broadcast_by_value,
    slice_batches,
    get_utf8_texts,
)
from talkmill.llm.words import (
    SPACE,
    WordBuffer,
    build_letter_table,
    extract_letter_words,
    mix64,
)
from talkmill.sources.scratch import materialize

# Features are hashed to this many bits, which bounds the model size regardless of vocabulary.
_FEATURE_BITS = 24
_STEM_BYTES = (4, 5, 6, 7)
# Smoothing term added to each text's word count, so one word cannot dominate a very short text.
_PADDING_WORDS = 50
# Critical value of the likelihood-ratio statistic at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
_MIN_RATE_RATIO = 2


@dataclass(frozen=True)
class SeverityModel:
    """One weight per hashed feature, shared across the thresholds between ascending grades."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    penalty: float = 0.5,
) -> SeverityModel:
    """Train on ``labels``, which map each ``doc_id`` to one of a few numeric ``grade`` values.

    Samples at most ``sample_size`` labelled IDs by hash, keeps one text per ID, and deduplicates
    identical texts. Conflicting labels resolve to the highest grade. Labels that contain a null or
    have no matching document or text are ignored. With a single grade the model always predicts
    that grade, and with none it predicts 0. A higher ``penalty`` gives fewer non-zero weights.
    """
    spark = documents.sparkSession
    sample = materialize(
        _sample_labelled_documents(documents, labels, sample_size), "graded-sample"
    )
    grade_counts = dict(sorted(sample.groupBy("grade").count().collect()))
    grades = np.array(list(grade_counts) or [0.0])
    letters = broadcast_by_value(spark, build_letter_table())
    features = _select_features(sample, grade_counts, letters)
    vectorize = partial(_vectorize_texts, letters, broadcast_by_value(spark, features))
    vector = apply_text_udf(vectorize, "columns array<int>, values array<float>")
    table = (
        with_struct_fields(sample, vector).drop("text").toArrow().sort_by("text_hash")
    )
    matrix = SparseRows(
        pc.list_parent_indices(table["columns"]).to_numpy(),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")),
    )
    levels = np.searchsorted(grades, table["grade"].to_numpy())
    weights, thresholds = fit_cumulative_logit(matrix, len(features), levels, penalty)
    return SeverityModel(
        grades, thresholds, features[weights != 0], weights[weights != 0]
    )


def grade_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``grade_probabilities``, the expected ``severity`` and a ``toxic`` flag to each document.

    A document is toxic if the probability of a grade above the lowest exceeds 0.5. Text that is
    null or contains no words has no features and gets the model's base rates. Each row's score
    depends only on its full text, so IDs may be null or duplicated. Empty input produces empty
    output.
    """
    spark = documents.sparkSession
    predict = partial(
        _predict,
        broadcast_by_value(spark, build_letter_table()),
        broadcast_by_value(spark, model),
    )
    schema = "grade_probabilities array<double>, severity double, toxic boolean"
    return with_struct_fields(documents, apply_text_udf(predict, schema))


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    sampled_labels = (
        labels.selectExpr("doc_id", "double(grade) AS grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(grade) AS grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    return (
        documents.selectExpr("doc_id", "string(text) AS text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.expr("max(text) AS text"))
        .groupBy("text")
        .agg(F.expr("max(grade) AS grade"), F.expr("xxhash64(text) AS text_hash"))
    )


def _select_features(
    sample: DataFrame, grade_counts: dict[float, int], letters: Broadcast
) -> np.ndarray:
    """Return the sorted features significantly more frequent on one side of any grade threshold."""
    is_discriminative = F.lit(False)
    for grade in list(grade_counts)[:-1]:
        n_above = sum(
            count for other_grade, count in grade_counts.items() if other_grade > grade
        )
        is_discriminative |= _is_discriminative(
            F.col("grade") > grade, n_above / sum(grade_counts.values())
        )
    selected_features = (
        sample.select("text", "grade")
        .mapInArrow(
            partial(_count_document_frequencies, letters),
            "feature int, grade double, holders bigint",
        )
        .groupBy("feature")
        .agg(is_discriminative.alias("telling"))
        .filter("telling")
    )
    return np.sort(selected_features.toArrow()["feature"].to_numpy())


def _is_discriminative(is_above: Column, fraction_above: float) -> Column:
    """Build an aggregate testing if a feature's rate differs significantly across a threshold."""
    statistic, rates = F.lit(0.0), []
    for in_group, expected_fraction in (
        (is_above, fraction_above),
        (~is_above, 1 - fraction_above),
    ):
        doc_count = F.sum(F.when(in_group, F.col("holders")).otherwise(0))
        rates.append(doc_count / expected_fraction)
        statistic += F.zeroifnull(2 * doc_count * F.ln(rates[-1] / F.sum("holders")))
    return (statistic >= _CHI_SQUARE_THRESHOLD) & (
        F.greatest(*rates) >= _MIN_RATE_RATIO * F.least(*rates)
    )


def _count_document_frequencies(
    letters: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies by feature and grade for each batch slice."""
    for batch in slice_batches(batches):
        matrix = _build_feature_matrix(get_utf8_texts(batch), letters.value)
        grades = batch["grade"].to_numpy()
        for grade in np.unique(grades):
            features, doc_counts = np.unique_counts(
                matrix.columns[grades[matrix.rows] == grade]
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "grade": np.full(len(features), grade),
                    "holders": doc_counts,
                }
            )


def _build_feature_matrix(
    texts: list[bytes], letters: np.ndarray, selected_features: np.ndarray | None = None
) -> SparseRows:
    """Build a row-ordered sparse matrix of the square roots of term frequencies (in percent).

    Columns are the feature hashes, or indices into the sorted ``selected_features`` if given.
    """
    code_points, text_offsets = extract_letter_words(texts, letters)
    data = code_points.tobytes().decode("utf-32-le").encode()
    starts = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == SPACE) + 1)
    words = WordBuffer(
        data,
        starts,
        np.searchsorted(np.flatnonzero(code_points == SPACE), text_offsets),
    )
    word_counts = np.diff(words.firsts)
    word_lengths = words.lengths
    text_indices = np.repeat(np.arange(len(texts)), word_counts)

    hashed_features = [(text_indices, mix64(~words.hashes()))]
    for stem_length in _STEM_BYTES:
        word_indices = np.flatnonzero(word_lengths >= stem_length)
        hashed_features.append(
            (
                text_indices[word_indices],
                mix64(words.leading_bytes(starts[word_indices], stem_length)),
            )
        )
    rows, hashes = map(np.concatenate, zip(*hashed_features))
    columns = (hashes >> (64 - _FEATURE_BITS)).astype(np.int32)
    if selected_features is not None:
        is_selected = np.isin(columns, selected_features, kind="table")
        rows = rows[is_selected]
        columns = np.searchsorted(selected_features, columns[is_selected])

    cell_keys, counts = np.unique((rows << _FEATURE_BITS) | columns, return_counts=True)
    rows, columns = np.divmod(cell_keys, 1 << _FEATURE_BITS)
    values = np.sqrt(100 * counts / (word_counts[rows] + _PADDING_WORDS))
    return SparseRows(rows, columns.astype(np.int32), values.astype(np.float32))


def _vectorize_texts(
    letters: Broadcast, features: Broadcast, texts: list[bytes]
) -> list[pa.Array]:
    matrix = _build_feature_matrix(texts, letters.value, features.value)
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    return [
        pa.ListArray.from_arrays(offsets, flat)
        for flat in (matrix.columns, matrix.values)
    ]


def _predict(letters: Broadcast, shared: Broadcast, texts: list[bytes]) -> list:
    model = shared.value
    scores = _build_feature_matrix(texts, letters.value, model.features).times(
        model.weights, len(texts)
    )
    exceedance = compute_exceedance_probability(scores[:, None], model.thresholds)
    probabilities = np.diff(1 - exceedance, prepend=0, append=1)
    return [
        probabilities.tolist(),
        probabilities @ model.grades,
        probabilities[:, 0] < 0.5,
    ]
