"""Remove passages that occur more than once in a corpus, using super-k-mer partitioning.

A window's minimiser is the smallest hash among its short n-grams, so identical windows always
share a minimiser and adjacent windows usually do. A run of windows with the same minimiser (a
super-k-mer) is shuffled to that minimiser's bucket as a single string. Each word is therefore
shuffled about three times instead of once per window. Sorting the windows within each bucket then
finds the exact duplicates.
See Li et al., "Memory Efficient Minimum Substring Partitioning" (2013).

Skew is handled in two ways. Identical super-k-mers are deduplicated map-side, so only one copy is
shuffled. Bucket sizes are also measured up front, and windows assigned to an oversized bucket are
partitioned by their own hash instead.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.llm.documents import join_findings
from talkmill.llm.skew import get_shuffle_partitions
from talkmill.llm.tasks import (
    apply_text_udf,
    broadcast_by_value,
    slice_batches,
    get_utf8_texts,
)
from talkmill.llm.words import (
    WordBuffer,
    find_gaps,
    merge_spans,
    mix64,
    rolling_hashes,
    find_run_starts,
    split_words,
)

_MINIMISER_WORDS = 3
_TEXT_BYTES_PER_BUCKET = 1 << 20
_LEAST_BUCKETS_PER_PARTITION = 4
# Caps the broadcast bitmap of oversized buckets at 16 MB.
_MOST_BUCKETS = 1 << 27
_OVERFULL_TIMES_MEAN = 4
_BYTES_PER_DISPATCH = 24 << 20

_KEY = "struct(coalesce(bigint(doc_id), 0) AS doc_id, xxhash64(text) AS text_hash)"
_PLACE = ("doc_id", "text_hash", "start", "windows")
_RESULT = """n_words bigint, n_removed bigint,
    removed_spans array<struct<start: bigint, stop: bigint>>, kept_text string"""

# A run of consecutive windows: its location fields, then its bucket. Runs stack into 2-D arrays.
Run = list[int]
_DOC_ID, _TEXT_HASH, _START, _WINDOWS, _BUCKET = _RUN_FIELDS = range(5)


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those within a single document or in duplicate rows. Duplicates are always
    detected against the original input.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open ranges of word indices) and
    ``kept_text`` (the remaining words, joined by single spaces). Null text is treated as empty, and
    nothing is removed from a text shorter than one window. IDs may be null or duplicated. Empty
    input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = documents.selectExpr(f"{_KEY} AS key", "string(text) AS text").select(
        "key.*", "text"
    )
    partitioner_bc = broadcast_by_value(
        documents.sparkSession, _build_balanced_partitioner(texts, window)
    )
    repeats = (
        # Sort so that a retried task deduplicates the same copies as its first attempt.
        texts.sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(
            partial(_partition_super_kmers, partitioner_bc),
            "bucket int, places binary, phrases binary",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_repeats_per_bucket, window),
            ", ".join(f"{name} bigint" for name in _PLACE),
        )
        .groupBy(F.struct("doc_id", "text_hash"))
        .agg(F.expr(f"collect_set(array(start, start + windows + {window - 1:d}))"))
    )
    return join_findings(
        documents,
        F.expr(_KEY),
        repeats,
        partial(apply_text_udf, _remove_repeats, _RESULT),
    )


@dataclass(frozen=True)
class _BucketPartitioner:
    """Assigns each window to a bucket based only on its words."""

    window: int
    buckets: int
    overfull: np.ndarray

    def super_kmers(self, words: WordBuffer) -> tuple[np.ndarray, ...]:
        """Return the text index, first word index, window count and bucket of each super-k-mer."""
        text_indices, window_starts = words.windows(self.window)
        hashes = words.hashes()
        ngram_size = min(_MINIMISER_WORDS, self.window)
        minimisers = _sliding_minimum(
            rolling_hashes(hashes, ngram_size), self.window - ngram_size + 1
        )
        buckets = self._bucket_of(minimisers[window_starts])
        skewed_indices = np.flatnonzero(
            self.overfull[buckets >> 6] >> (buckets & 63) & 1
        )
        if len(skewed_indices):
            window_hashes = rolling_hashes(hashes, self.window)[
                window_starts[skewed_indices]
            ]
            buckets[skewed_indices] = self._bucket_of(~window_hashes)
        run_starts = find_run_starts(text_indices, buckets)
        return (
            text_indices[run_starts],
            window_starts[run_starts],
            np.diff(run_starts, append=len(window_starts)),
            buckets[run_starts],
        )

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((mix64(hashes) >> 32) * np.uint64(self.buckets) >> 32).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _build_balanced_partitioner(texts: DataFrame, window: int) -> _BucketPartitioner:
    """Derive the bucket count from the corpus size and flag buckets skewed by hot minimisers."""
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    min_buckets = _LEAST_BUCKETS_PER_PARTITION * get_shuffle_partitions(texts)
    n_buckets = min(
        max(total_bytes // _TEXT_BYTES_PER_BUCKET, min_buckets), _MOST_BUCKETS
    )
    base_partitioner = _BucketPartitioner(
        window, n_buckets, np.zeros(n_buckets // 64 + 1, np.int64)
    )
    measure_sizes = partial(
        _measure_bucket_sizes, broadcast_by_value(texts.sparkSession, base_partitioner)
    )
    # Each word is shuffled about three times, hence the factor of 3 in the mean bucket size.
    max_bucket_bytes = _OVERFULL_TIMES_MEAN * 3 * total_bytes // n_buckets
    bitmap = (
        texts.select("text")
        .mapInArrow(measure_sizes, "bucket bigint, bytes bigint")
        .groupBy("bucket")
        .agg(F.expr("sum(bytes) AS bytes"))
        .filter(F.col("bytes") > max_bucket_bytes)
        .groupBy(F.expr("bucket DIV 64 AS place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bucket % 64))) AS bits"))
        .toArrow()
    )
    overfull = base_partitioner.overfull.copy()
    overfull[bitmap["place"].to_numpy()] = bitmap["bits"].to_numpy()
    return replace(base_partitioner, overfull=overfull)


def _measure_bucket_sizes(
    router: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(get_utf8_texts(batch))
        _, starts, window_counts, buckets = router.value.super_kmers(words)
        sizes = (
            words.starts[starts + window_counts + router.value.window - 1]
            - words.starts[starts]
        )
        unique_buckets, bucket_indices = np.unique_inverse(buckets)
        yield pa.record_batch(
            {
                "bucket": unique_buckets,
                "bytes": np.bincount(bucket_indices, sizes).astype(int),
            }
        )


class _SuperKmerDeduplicator:
    """Tracks distinct super-k-mers and the runs already known to be duplicates.

    A super-k-mer seen twice is kept as a placeholder with a window count of zero. Its own runs are
    already recorded, but it may still match windows in other super-k-mers.
    """

    def __init__(self):
        self.pending: dict[bytes, Run] = {}
        self.repeated: list[Run] = []

    def add(self, phrases: list[bytes], runs: list[Run]) -> None:
        """Add super-k-mers. An empty phrase marks a run that is already a known duplicate."""
        for phrase, run in zip(phrases, runs):
            if not phrase:
                self.repeated.append(run)
            elif (existing_run := self.pending.setdefault(phrase, run)) is not run:
                self.repeated += filter(itemgetter(_WINDOWS), (existing_run, run))
                self.pending[phrase] = [0] * len(_PLACE) + [run[_BUCKET]]

    def settled(self) -> np.ndarray:
        """Return the known duplicate runs, merging adjacent ones."""
        return _merge_adjacent_runs(_runs_to_array(sorted(self.repeated)))


def _runs_to_array(runs: Iterable[Run]) -> np.ndarray:
    return np.array(list(runs), np.int64).reshape(-1, len(_RUN_FIELDS))


def _merge_adjacent_runs(runs: np.ndarray) -> np.ndarray:
    """Merge each run into the previous one if it starts where that one ends."""
    doc_ids, text_hashes, starts, window_counts, _ = runs.T
    group_starts = find_run_starts(
        doc_ids, text_hashes, starts + window_counts - np.cumsum(window_counts)
    )
    merged = runs[group_starts]
    merged[:, _WINDOWS] = np.add.reduceat(window_counts, group_starts)
    return merged


def _partition_super_kmers(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into super-k-mers, buffer them, and periodically flush one row per bucket."""
    partitioner = shared.value
    deduplicator = _SuperKmerDeduplicator()
    buffered_bytes = 0
    for batch in slice_batches(batches):
        words = split_words(get_utf8_texts(batch))
        text_indices, starts, window_counts, buckets = partitioner.super_kmers(words)
        keys = (
            batch[name].to_numpy()[text_indices] for name in ("doc_id", "text_hash")
        )
        runs = np.column_stack(
            [*keys, starts - words.firsts[text_indices], window_counts, buckets]
        )
        phrases = words.phrases(starts, starts + window_counts + partitioner.window - 1)
        deduplicator.add(phrases, runs.tolist())
        buffered_bytes += sum(map(len, phrases)) + runs.nbytes
        if buffered_bytes >= _BYTES_PER_DISPATCH:
            yield _serialize_buckets(deduplicator, partitioner.buckets)
            deduplicator = _SuperKmerDeduplicator()
            buffered_bytes = 0
    if buffered_bytes:
        yield _serialize_buckets(deduplicator, partitioner.buckets)


def _serialize_buckets(
    deduplicator: _SuperKmerDeduplicator, n_buckets: int
) -> pa.RecordBatch:
    # Known duplicates need no further comparison, so distribute them by document key.
    duplicate_runs = deduplicator.settled()
    duplicate_runs[:, _BUCKET] = (
        duplicate_runs[:, _DOC_ID] ^ duplicate_runs[:, _TEXT_HASH]
    ) % n_buckets
    runs = np.concatenate(
        [_runs_to_array(deduplicator.pending.values()), duplicate_runs]
    )
    phrases = [*deduplicator.pending, *[b""] * len(duplicate_runs)]
    order = np.argsort(runs[:, _BUCKET], kind="stable")
    bucket_starts = find_run_starts(runs[order, _BUCKET])
    groups = [
        order[start:stop].tolist()
        for start, stop in pairwise([*bucket_starts, len(order)])
    ]
    compress = zstandard.ZstdCompressor().compress
    return pa.record_batch(
        {
            "bucket": runs[order[bucket_starts], _BUCKET].astype(np.int32),
            "places": [compress(runs[group].T.tobytes()) for group in groups],
            "phrases": [
                compress(b"\n".join([phrases[i] for i in group])) for group in groups
            ],
        }
    )


def _find_repeats_per_bucket(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the runs of repeated windows, one bucket at a time."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        deduplicator = _SuperKmerDeduplicator()
        for _, compressed_runs, compressed_phrases in bucket_rows:
            runs = (
                np.frombuffer(decompress(compressed_runs), np.int64)
                .reshape(len(_RUN_FIELDS), -1)
                .T
            )
            deduplicator.add(decompress(compressed_phrases).split(b"\n"), runs.tolist())
        runs = np.concatenate(
            [deduplicator.settled(), _find_repeated_runs(deduplicator.pending, window)]
        )
        yield pa.record_batch(dict(zip(_PLACE, runs.T)))


def _find_repeated_runs(super_kmers: dict[bytes, Run], window: int) -> np.ndarray:
    """Find runs of duplicate windows by sorting on hash, then on text to rule out collisions."""
    words = split_words(list(super_kmers))
    kmer_indices, window_starts = words.windows(window)
    hashes = rolling_hashes(words.hashes(), window)[window_starts]
    order = np.argsort(hashes)
    candidates = _find_adjacent_duplicates(order, np.diff(hashes[order]) == 0)
    phrases = pa.array(
        words.phrases(window_starts[candidates], window_starts[candidates] + window),
        pa.large_binary(),
    )
    ranks = pc.rank(phrases, tiebreaker="dense").to_numpy().astype(np.int64)
    duplicates = candidates[np.bincount(ranks)[ranks] > 1]

    runs = _runs_to_array(super_kmers.values())[kmer_indices[duplicates]]
    runs[:, _START] += (
        window_starts[duplicates] - words.firsts[kmer_indices[duplicates]]
    )
    runs = runs[runs[:, _WINDOWS] > 0]
    runs[:, _WINDOWS] = 1
    return _merge_adjacent_runs(runs)


def _find_adjacent_duplicates(order: np.ndarray, equals_next: np.ndarray) -> np.ndarray:
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[:-1][equals_next]] = is_duplicate[order[1:][equals_next]] = True
    return np.flatnonzero(is_duplicate)


def _remove_repeats(texts: list[bytes], repeats: list[list | None]) -> Iterable[tuple]:
    results = []
    for text, spans in zip(texts, repeats):
        words, removed_spans = text.split(), merge_spans(spans or [])
        gaps = find_gaps(removed_spans, len(words))
        kept_text = b" ".join(
            b" ".join(words[start:stop]) for start, stop in gaps if start < stop
        )
        n_removed = sum(stop - start for start, stop in removed_spans)
        results.append(
            (len(words), n_removed, removed_spans, kept_text.decode(errors="replace"))
        )
    return zip(*results)
