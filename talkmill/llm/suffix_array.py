"""Build a generalised suffix array and its longest common prefixes (LCP) using only DataFrames.

Implements the prefix doubling of Manber and Myers (1993), with the discarding technique of
Dementiev et al., "Better External Memory Suffix Array Construction" (2008). A suffix's rank is the
number of smaller suffixes, i.e. its index in the array; equal suffixes share a rank. Each pass
turns ranks by the first h symbols into ranks by the first 2h. Sequences shorter than h are fully
ranked and excluded from later passes, so the working set shrinks quickly. Each pass is
materialised in the shared scratch directory.

Equal prefixes are aggregated into counts, then ranked in blocks. Both sides are materialised when
the ranks are joined back, so adaptive query execution can split partitions skewed by a hot prefix.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.llm.skew import with_exclusive_prefix_sum
from talkmill.sources.scratch import materialize

# The rank of the empty suffix.
_END_SENTINEL = -1


class SuffixArray(NamedTuple):
    """Ranked suffixes and the intermediate rank tables from each doubling pass."""

    suffixes: DataFrame
    """The ``rank`` of each suffix, keyed by its ``sequence`` and ``remaining`` symbol count."""
    halves: dict[int, DataFrame]
    """For each h, the h-symbol ranks ``head`` and ``tail`` that make up each 2h-symbol ``rank``."""
    block_size: int
    """Maximum number of ranks a task processes at once. Also roughly the number of blocks."""


def sort_suffixes(symbols: DataFrame) -> SuffixArray:
    """Rank all suffixes, given a materialised DataFrame with one row per symbol.

    Each row has its ``sequence``, that sequence's ``length``, the number of symbols ``remaining``
    to the end (including itself), and a ``rank`` equal to the number of rows with a smaller symbol.
    """
    ranked = symbols.select("sequence", "length", "remaining", "rank")
    n_symbols, max_length = ranked.selectExpr(
        "count(*)", "coalesce(max(length), 0)"
    ).first()
    completed_dfs = []
    halves = {}
    step = 1
    block_size = math.isqrt(n_symbols) + 1
    while step < max_length:
        tail_expr = f"lag(rank, {step}, {_END_SENTINEL}) OVER (PARTITION BY sequence ORDER BY remaining)"
        pairs = materialize(ranked.selectExpr("*", f"{tail_expr} AS tail"), "suffixes")
        completed_dfs.append(pairs.filter(f"length < {step}").drop("tail"))
        active_pairs = pairs.filter(f"length >= {step}").withColumnRenamed(
            "rank", "head"
        )
        pairs_to_rank = active_pairs.filter(f"remaining >= {step}")
        halves[step] = materialize(_rank_pairs(pairs_to_rank, block_size), "ranks")
        ranked = active_pairs.join(halves[step], ["head", "tail"], "left").selectExpr(
            "sequence", "length", "remaining", "coalesce(rank, head) AS rank"
        )
        step *= 2
    suffixes = reduce(DataFrame.unionByName, completed_dfs, ranked).drop("length")
    return SuffixArray(suffixes, halves, block_size)


def _rank_pairs(pairs: DataFrame, block_size: int) -> DataFrame:
    """Rank suffixes by ``tail`` within each ``head`` group, offset by the head's rank."""
    pair_counts = pairs.groupBy("head", "tail").count()
    block = F.expr(f"tail DIV {block_size}")
    pair_offsets = with_exclusive_prefix_sum(
        pair_counts, "smaller", F.col("count"), ["head"], block, ["tail"]
    )
    return pair_offsets.selectExpr("head", "tail", "head + smaller AS rank")


def compute_lcp(ranks: DataFrame, suffix_array: SuffixArray) -> DataFrame:
    """Given each ``rank`` and its suffix ``count``, compute its LCP with the next as ``shared``.

    Walks the doubling passes in reverse, splitting both ranks into halves. If the heads match,
    their length is added to the LCP and the tails are compared next. Otherwise the comparison
    continues within the heads.
    """
    sides = ("lower", "upper")
    heads_match = "lower_head = upper_head"
    # Give each empty tail a distinct negative rank to avoid a skewed join key.
    next_rank_exprs = [
        f"""IF({heads_match}, IF({side}_tail = {_END_SENTINEL}, {_END_SENTINEL} - rank, {side}_tail),
               coalesce({side}_head, {side})) AS {side}"""
        for side in sides
    ]
    pairs = ranks.selectExpr(
        "rank", "0 AS shared", "rank AS lower", "rank + count AS upper"
    )
    for step, halves in reversed(suffix_array.halves.items()):
        for side in sides:
            pairs = pairs.join(
                halves.toDF(f"{side}_head", f"{side}_tail", side), side, "left"
            )
        pairs = pairs.selectExpr(
            "rank", f"shared + IF({heads_match}, {step}, 0) AS shared", *next_rank_exprs
        )
    return pairs.select("rank", "shared")
