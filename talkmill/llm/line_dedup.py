"""Delete later copies of repeated runs of lines, without leaving the JVM.

Every line gets an id. A line that occurs once can be in no repeat, so documents fall apart into
sequences of repeated lines, and a suffix array is built over those. Neighbours in the array that
share enough lines form a longest-common-prefix interval: all places of one maximal repeated run.
Its first place stays and the others are deleted. Texts move only in the final join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import quote_literal
from talkmill.llm.documents import document_key, join_findings
from talkmill.llm.skew import with_group_totals, with_exclusive_prefix_sum
from talkmill.llm.suffix_array import SuffixArray, compute_lcp, sort_suffixes
from talkmill.sources.scratch import materialize

_NON_BLANK = r"\S"


def remove_repeated_lines(
    documents: DataFrame, min_chars: int | None = None
) -> DataFrame:
    """Delete each line in a run of lines that also starts earlier and holds a non-blank line.

    A blank line has only ASCII white space. It is layout, and goes only as part of such a run.
    If ``min_chars`` is given, a run counts by having that many characters instead, blank or not.

    Lines end at LF, which counts as one character of each, and are compared unchanged. Earlier
    means in a smaller ``doc_id`` or further up in the same text. A null id comes last, and equal
    ids are ordered by a hash of their texts. Rows with the same id and text are one document and
    all get its result.

    Adds ``n_lines``, ``n_removed``, ``removed_runs`` (see :func:`repeated_runs`) and ``kept_text``.
    A null text has no lines and stays null, an empty text has one. No rows give no rows.
    """
    run = "struct(start, stop, source.document.doc_id AS source_id, source.line AS source_start)"
    runs = (
        find_repeated_runs(documents, min_chars)
        .groupBy("document")
        .agg(F.expr(f"sort_array(collect_list({run}))"))
    )
    return join_findings(documents, document_key(), runs, _remove_runs)


def _remove_runs(found: Column) -> Column:
    """The result for one document, from its runs, which rise in both start and stop."""
    runs = F.coalesce(found, F.array())

    def result(lines: Column) -> Column:
        count = F.coalesce(F.array_size(lines), F.lit(0))
        gaps = F.zip_with(
            F.array_prepend(runs["stop"], 0),
            F.array_append(runs["start"], count),
            lambda start, stop: F.array(start, F.greatest(stop - start, F.lit(0))),
        )
        kept = F.flatten(
            F.transform(gaps, lambda gap: F.slice(lines, gap[0] + 1, gap[1]))
        )
        return F.struct(
            count.cast("bigint").alias("n_lines"),
            F.aggregate(gaps, count.cast("bigint"), lambda n, gap: n - gap[1]).alias(
                "n_removed"
            ),
            runs.alias("removed_runs"),
            F.array_join(kept, "\n").alias("kept_text"),
        )

    # As the argument of a function, the text is split once however many runs it has.
    return F.transform(F.array(F.split("text", "\n")), result)[0]


def find_repeated_runs(documents: DataFrame, min_chars: int | None = None) -> DataFrame:
    """The later copies of maximal repeated runs, without those that lie inside another.

    Returns the ``document`` key, the half-open range of line numbers ``start`` to ``stop``, and
    as ``source`` the document and line where the run first occurs.
    """
    if min_chars is not None and min_chars < 1:
        raise ValueError("A run needs at least one character")
    lines = materialize(
        _build_line_sequences(_find_repeated_lines(documents), min_chars),
        "line-sequences",
    )
    array = sort_suffixes(lines)
    starts = (
        lines.filter("least_depth IS NOT NULL")
        .drop("rank", "length")
        .join(array.suffixes, ["sequence", "remaining"])
    )
    starts = materialize(starts.drop("sequence"), "run-starts")
    copies = (
        starts.select("rank", "place")
        .join(_compute_lcp_intervals(starts, array), "rank")
        .filter("place <> source")
        .selectExpr(
            "place.document",
            "place.line AS start",
            "place.line + lines AS stop",
            "source",
        )
    )
    reached = """max(stop) OVER (PARTITION BY document ORDER BY start, stop DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        copies.selectExpr("*", f"coalesce({reached}, 0) AS reached")
        .filter("stop > reached")
        .drop("reached")
    )


def _find_repeated_lines(documents: DataFrame) -> DataFrame:
    """The lines that occur more than once. Their id, ``rank``, stands for 128 bits of SHA-256."""
    digested = f"""transform(split(text, '\\n'), line -> struct(
        unhex(left(sha2(line, 256), 32)) AS digest, length(line) + 1 AS chars,
        line NOT RLIKE {quote_literal(_NON_BLANK)} AS blank))"""
    lines = (
        documents.filter("text IS NOT NULL")
        .select(document_key().alias("document"), F.expr(f"{digested} AS lines"))
        .dropDuplicates(["document"])
        .selectExpr("document", "posexplode(lines) AS (line, content)")
        .select("document", "line", "content.*")
    )
    lines = materialize(lines, "lines")
    repeated = lines.groupBy("digest").count().filter("count > 1")
    block = F.substring("digest", 1, 2)
    ids = with_exclusive_prefix_sum(
        repeated, "rank", F.col("count"), [], block, ["digest"]
    )
    return lines.join(ids.select("digest", "rank"), "digest").drop("digest")


def _build_line_sequences(lines: DataFrame, min_chars: int | None) -> DataFrame:
    """Chain adjacent repeated lines, and find the run lengths that each one has to be tried with.

    A run from a line counts from ``least_depth`` lines on. Beyond ``most_depth`` it would count
    without that line, and the next line's runs cover the rest.
    """
    whole = "PARTITION BY document, chain"
    in_order = f"{whole} ORDER BY line"
    if min_chars is None:
        depth = f"min(IF(blank, NULL, line)) OVER ({in_order} DESC) - line + 1"
    else:
        in_reach = (
            f"ORDER BY offset RANGE BETWEEN CURRENT ROW AND {min_chars - 1:d} FOLLOWING"
        )
        depth = f"IF(all_chars - offset < {min_chars:d}, NULL, count(*) OVER ({whole} {in_reach}))"
    return (
        lines.selectExpr(
            "*",
            "line - row_number() OVER (PARTITION BY document ORDER BY line) AS chain",
        )
        .selectExpr(
            "*",
            f"sum(chars) OVER ({in_order}) - chars AS offset",
            f"sum(chars) OVER ({whole}) AS all_chars",
            f"int(count(*) OVER ({whole})) AS length",
            f"max(line) OVER ({whole}) - line + 1 AS remaining",
        )
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS number",
            f"{depth} AS depth",
        )
        .selectExpr(
            f"min(number) OVER ({whole}) AS sequence",
            "length",
            "remaining",
            "rank",
            "struct(document, line) AS place",
            "depth AS least_depth",
            f"greatest(depth, coalesce(lead(depth) OVER ({in_order}), remaining)) AS most_depth",
        )
    )


def _compute_lcp_intervals(starts: DataFrame, array: SuffixArray) -> DataFrame:
    """For each rank and interval around it, the ``lines`` all members share and their ``source``.

    At a given depth, an interval ends at each rank that shares fewer lines with the next.
    """
    ranks = starts.groupBy("rank").agg(
        F.expr("count(*) AS count"),
        *(
            F.min(name).alias(name)
            for name in ("place", "remaining", "least_depth", "most_depth")
        ),
    )
    depths = F.explode(F.sequence("least_depth", "most_depth")).alias("depth")
    members = ranks.join(compute_lcp(ranks, array), "rank")
    members = materialize(
        members.select("rank", "place", "remaining", "shared", depths), "depths"
    )
    ends = F.expr("int(shared < depth)")
    block = F.expr(f"rank DIV {array.block_size}")
    return with_group_totals(
        with_exclusive_prefix_sum(members, "number", ends, ["depth"], block, ["rank"]),
        ["depth", "number"],
        "rank",
        source=("min", "place"),
        lines=("min", "IF(shared < depth, remaining, shared)"),
    ).select("rank", "source", "lines")
