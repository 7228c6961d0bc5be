"""Pack tokenised documents into as few training sequences as possible, splitting only long ones.

Pieces of equal length are interchangeable, so a global bin-packing plan is built from a histogram
of piece lengths. Each piece is then assigned a slot by its index among pieces of the same length.
The packing is therefore as tight as on a single machine and independent of input partitioning.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.llm.bin_plan import BinGroup, plan_bins
from talkmill.llm.skew import with_exclusive_prefix_sum
from talkmill.llm.tasks import broadcast_by_value, slice_batches, get_utf8_texts
from talkmill.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    WORD_BPE,
    TextEncoder,
    resolve_vocabulary_path,
)
from talkmill.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

_BLOCKS_PER_LENGTH = 1024
_SLICE_BYTES = 2 << 20
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "stop_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split into pieces of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32); other columns are ignored. A null or empty text produces only ``end_id``. Rows with
    a null or duplicate id are encoded too. Empty input returns an empty DataFrame.
    """
    encoder = TextEncoder(tokenizer_path or resolve_vocabulary_path(WORD_BPE))
    tokenize = partial(
        _tokenize_batches,
        broadcast_by_value(documents.sparkSession, encoder),
        capacity,
        end_id,
    )
    return (
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        .mapInArrow(tokenize, "doc_id bigint, piece int, ids binary")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity:d}L AS start",
            f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, filled contiguously, and hold at most ``capacity`` tokens.
    Pieces of equal length are ordered by a hash, and duplicate rows each get their own slot.
    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. Empty input returns
    an empty DataFrame.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    length_counts = dict(
        pieces.groupBy(F.expr("coalesce(length, 0)")).count().collect()
    )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(length_counts, capacity))
    )
    keyed_pieces = pieces.selectExpr(
        "doc_id", "piece", "length", "struct(*) AS original"
    )
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_BLOCKS_PER_LENGTH))
    return (
        with_exclusive_prefix_sum(
            keyed_pieces, "number", F.lit(1), ["length"], block, ["doc_id", "piece"]
        )
        .join(F.broadcast(slots), "length")
        .filter("first_number <= number AND number < stop_number")
        .selectExpr(
            "original.*",
            "first_sequence + (number - first_number) DIV per_sequence AS sequence_id",
            "first_offset + (number - first_number) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its ``pieces`` for attention masks."""
    return packed_pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.expr(
            "sort_array(collect_list(struct(offset, length, doc_id, piece))) AS pieces"
        ),
    )


def _tokenize_batches(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_token = end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    bytes_per_piece = capacity * TOKEN_ID_DTYPE.itemsize
    for batch in slice_batches(batches, _SLICE_BYTES):
        encoded_texts = (
            ids + end_token for ids in encoder.value.encode(get_utf8_texts(batch))
        )
        pieces = (
            (row_index, start // bytes_per_piece, ids[start : start + bytes_per_piece])
            for row_index, ids in enumerate(encoded_texts)
            for start in range(0, len(ids), bytes_per_piece)
        )
        row_indices, piece_indices, ids = map(pa.array, zip(*pieces))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.cast(pa.int32()),
                "ids": ids,
            }
        )


def _build_slot_table(plan: list[BinGroup]) -> pa.Table:
    """Map piece index ranges to sequences and offsets, with one row per length and bin group."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for n_bins, contents in plan:
        offset = 0
        for length, per_bin in contents.items():
            stop = assigned_counts[length] + n_bins * per_bin
            slots.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            assigned_counts[length],
                            stop,
                            per_bin,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            assigned_counts[length] = stop
            offset += length * per_bin
        sequence_id += n_bins
    return pa.Table.from_pylist(
        slots, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )
