"""Group near-duplicate documents by SimHash, using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance d if and only if their balls of radius d/2 share a
variant. All variants of each distinct fingerprint (2,081 for distance 4) are therefore shuffled by
cell, a 24-bit XOR fold of the variant. The fold is linear, so a ball maps to only 301 cells, and
its variants in each cell are shuffled as a single row and expanded afterwards. Each differing bit
changes the cell, so a large group of near-duplicates is spread over many tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmill.llm.documents import document_key, select_one_per_key
from talkmill.llm.skew import (
    salted_left_join,
    get_shuffle_partitions,
    with_group_totals,
)
from talkmill.llm.tasks import apply_text_udf
from talkmill.llm.words import enumerate_groups, find_run_starts
from talkmill.operators.graphs import connected_components
from talkmill.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_CELL_BITS = 24
_CELL_MASK = (1 << _CELL_BITS) - 1


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    more than half of the XXH64 hashes of all the text's shingles. A text with too few words is a
    single shingle. A null or blank text has fingerprint zero, which is matched like any other.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the group's smallest
    id, or null if all are null) for every row, including duplicates. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    groups = _with_group_representatives(documents, shingle_words, max_distance)
    return groups.selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`group_near_duplicates`.

    The row with the smallest id is kept, with ties broken by a hash of the text.
    """
    representatives = _with_group_representatives(
        documents, shingle_words, max_distance
    ).filter("document = leader")
    return select_one_per_key(
        documents, document_key(), representatives.select("leader")
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer."""
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "bits bigint")[
        "bits"
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build verified edges ``(a, b)`` that connect all ``bits`` values within ``max_distance``.

    Fingerprints that share a variant are linked as a star graph rather than pairwise.
    """
    ball = _HammingBall(max_distance)
    shifts = range(0, 64, _CELL_BITS)
    xor_fold_expr = " ^ ".join(f"shiftrightunsigned(bits, {shift})" for shift in shifts)
    step_literals = ", ".join(map(str, ball.steps))
    n_partitions = get_shuffle_partitions(fingerprints)
    return (
        fingerprints.select("bits")
        .distinct()
        # Set explicit partition counts, or Spark would size both stages by their small input.
        .repartition(n_partitions, F.xxhash64("bits"))
        .selectExpr("bits", f"explode(array({step_literals})) AS step")
        .selectExpr(f"int(({xor_fold_expr}) & {_CELL_MASK}) ^ step AS cell", "bits")
        .repartition(n_partitions, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(ball.collisions, "a bigint, b bigint")
        .filter(f"bit_count(a ^ b) <= {max_distance:d}")
    )


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, with its group's minimum key."""
    fingerprints = documents.select(
        document_key().alias("document"), fingerprint(shingle_words).alias("bits")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    edges = (
        build_fingerprint_edges(fingerprints, max_distance)
        .select(_to_hex("a"), _to_hex("b"))
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    hex_fingerprints = fingerprints.select(
        "document", _to_hex("bits").alias("fingerprint")
    )
    labelled = salted_left_join(
        hex_fingerprints, components, "fingerprint", "document"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    return with_group_totals(
        labelled, ["component"], "document", leader=("min", "document")
    )


def _to_hex(column: str) -> Column:
    return F.lpad(F.lower(F.hex(column)), 16, "0")


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> list[np.ndarray]:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(fingerprint_bits, texts):
        words = text.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        row_bits[:] = bit_counts > len(hashes) // 2
    return [np.packbits(fingerprint_bits).view("<i8")]


def _hash_to_cell(values: np.ndarray) -> np.ndarray:
    shifted = [values >> shift for shift in range(0, 64, _CELL_BITS)]
    return (np.bitwise_xor.reduce(shifted) & _CELL_MASK).astype(np.int32)


class _HammingBall:
    """XOR masks that flip up to ``ceil(max_distance / 2)`` bits, sorted by their cell hash."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        flip_counts = range((max_distance + 1) // 2 + 1)
        bit_masks = [1 << pos for pos in range(64)]
        flips = np.array(
            [
                sum(subset)
                for count in flip_counts
                for subset in combinations(bit_masks, count)
            ],
            "u8",
        )
        self.flips = flips[np.argsort(_hash_to_cell(flips), kind="stable")]
        self.steps, self.firsts, self.sizes = np.unique(
            _hash_to_cell(self.flips), return_index=True, return_counts=True
        )

    def collisions(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges between fingerprints that share a variant. Input must be sorted by cell."""
        for cells, bits in _rebatch_by_cell(batches):
            step_indices = np.searchsorted(self.steps, cells ^ _hash_to_cell(bits))
            row_indices, offsets = enumerate_groups(self.sizes[step_indices])
            fingerprints = bits[row_indices]
            variants = (
                fingerprints
                ^ self.flips[self.firsts[step_indices][row_indices] + offsets]
            )
            sorted_variants = np.sort(variants)
            shared_variants = pa.array(
                sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
            )
            if len(shared_variants):
                is_shared = np.asarray(pc.is_in(variants, shared_variants))
                yield self._links(variants[is_shared], fingerprints[is_shared])

    def _links(self, variants: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
        """Link each variant's fingerprints to a hub, the smallest within ``max_distance`` of all.

        Two fingerprints share many variants but are linked only at their own midpoint. If a third
        fingerprint is the hub there, it is within range of both and smaller than either, so the
        same rule connects them to it. For an odd distance the hub may not be the smallest, so
        edges are kept at every variant where they are found.
        """
        exceeds_radius = (
            np.bitwise_count(variants ^ fingerprints) > self.max_distance // 2
        )
        order = np.lexsort([fingerprints, exceeds_radius, variants])
        variants = variants[order]
        fingerprints = fingerprints[order]
        group_starts = find_run_starts(variants)
        hubs = np.repeat(
            fingerprints[group_starts], np.diff(group_starts, append=len(fingerprints))
        )
        edge_mask = hubs != fingerprints
        if self.max_distance % 2 == 0:
            edge_mask &= variants == _compute_midpoints(hubs, fingerprints)
        edges = np.unique(
            np.column_stack([hubs, fingerprints])[edge_mask], axis=0
        ).view(np.int64)
        return pa.record_batch(dict(zip("ab", edges.T)))


def _compute_midpoints(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each origin with the lower half of the bits that differ from its target flipped."""
    diff_bits = origins ^ targets
    flip_counts = np.bitwise_count(diff_bits) // 2
    for i in range(flip_counts.max(initial=0)):
        diff_bits = np.where(i < flip_counts, diff_bits & (diff_bits - 1), diff_bits)
    return targets ^ diff_bits


def _rebatch_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches so that no cell is split across batches."""
    cells = np.empty(0, np.int32)
    bits = np.empty(0, np.uint64)
    for batch in filter(len, batches):
        cells = np.append(cells, batch["cell"].to_numpy())
        bits = np.append(bits, batch["bits"].to_numpy().view(np.uint64))
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield cells[:last_cell_start], bits[:last_cell_start]
        cells = cells[last_cell_start:]
        bits = bits[last_cell_start:]
    yield cells, bits
