"""Detect and remove benchmark contamination in training text.

Benchmark items are compiled into a suffix automaton, and each task streams its documents' words
through it, so the corpus is never shuffled. The benchmark is processed in bounded-size blocks,
with one corpus pass per block, so a task holds only one block in memory at a time.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.llm.documents import with_struct_fields
from talkmill.llm.skew import with_exclusive_prefix_sum
from talkmill.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from talkmill.llm.tasks import apply_text_udf, broadcast_by_value
from talkmill.llm.words import ALPHANUMERIC, find_gaps, merge_spans
from talkmill.sources.scratch import materialize

_RESULT_SCHEMA = """n_words bigint, n_hit bigint, hit_spans array<struct<start: bigint, stop: bigint>>,
    item_ids array<string>, kept_text string"""


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove word sequences that also appear in a benchmark item (``item_id``, ``text``).

    A shared sequence matches if it has at least ``window`` words or covers at least the fraction
    ``item_coverage`` of its item. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. Each automaton indexes ``block_bytes`` of items, plus at most one more
    item, and uses about 150 times that much memory. The block size does not affect the result.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (half-open ranges of word indices), ``item_ids``
    (sorted distinct strings, with null as an empty string) and ``kept_text`` (the text with the
    matched spans removed). Null text has no words and stays null. Each row's result depends only
    on its full text, so ids may be null or duplicated. An empty benchmark produces no matches,
    and empty input returns no rows.
    """
    if window < 1 or item_coverage <= 0:
        raise ValueError("The window and the item coverage must be positive")
    scanned_df = None
    prev_match_cols = [F.array().cast("array<string>")] * 2
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        items = [
            BenchmarkItem(
                item_id, words, min(window, math.ceil(item_coverage * len(words)))
            )
            for item_id, text in block
            if (words := bytes(text).translate(ALPHANUMERIC).split())
        ]
        scan_fn = partial(
            _scan_texts,
            broadcast_by_value(documents.sparkSession, SuffixAutomaton(items)),
        )
        if scanned_df is not None:
            documents = materialize(scanned_df.drop("kept_text"), "contamination")
            prev_match_cols = [F.col("hit_spans"), F.col("item_ids")]
        scanned_df = with_struct_fields(
            documents, apply_text_udf(scan_fn, _RESULT_SCHEMA, *prev_match_cols)
        )
    return scanned_df.withColumn("kept_text", F.coalesce("kept_text", "text"))


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list]:
    """Yield blocks of (item id, UTF-8 text) rows. Always yields at least one block."""
    items_df = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "binary(text) AS text"
    ).filter("length(text) > 0")
    item_size = F.expr("length(text) + length(item_id)")
    total_size = items_df.agg(F.coalesce(F.sum(item_size), F.lit(0))).first()[0]
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(1024))
    offsets_df = with_exclusive_prefix_sum(
        items_df, "offset", item_size, [], bucket, ["item_id", "text"]
    )
    for block_idx in range(total_size // block_bytes + 1):
        yield offsets_df.filter(f"offset DIV {block_bytes:d} = {block_idx}").drop(
            "offset"
        ).collect()


def _scan_texts(
    automaton: Broadcast, texts: list[bytes], earlier_spans: list, earlier_items: list
) -> Iterable[tuple]:
    results = []
    for text, prev_spans, prev_item_ids in zip(texts, earlier_spans, earlier_items):
        words = text.translate(ALPHANUMERIC).split()
        spans, item_ids = automaton.value.scan(words)
        spans = merge_spans(
            spans + [(span["start"], span["stop"]) for span in prev_spans]
        )
        n_hit = sum(stop - start for start, stop in spans)
        kept_text = _remove_spans(text, spans) if spans else None
        results.append(
            (len(words), n_hit, spans, sorted(item_ids.union(prev_item_ids)), kept_text)
        )
    return zip(*results)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """Remove the given word spans, leaving the surrounding text unchanged."""
    word_offsets = [
        word.span() for word in re.finditer(rb"[^ ]+", text.translate(ALPHANUMERIC))
    ]
    byte_spans = [
        (word_offsets[start][0], word_offsets[stop - 1][1]) for start, stop in spans
    ]
    kept_bytes = b"".join(
        text[start:stop] for start, stop in find_gaps(byte_spans, len(text))
    )
    return kept_bytes.decode(errors="replace")
