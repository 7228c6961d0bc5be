"""Exact document deduplication using content-defined chunking, entirely in the JVM.

Each text is split at content-defined boundaries and each distinct chunk is assigned an id. A
document is then represented by its recipe, the ordered list of its chunk ids. Chunks are shuffled
once, after map-side deduplication, to check for hash collisions byte for byte. Later stages
shuffle only recipes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.llm.documents import select_one_per_key
from talkmill.llm.skew import with_group_totals
from talkmill.operators.columns import with_pushdown_barrier
from talkmill.sources.scratch import materialize

# A chunk may end after a full stop or a newline, or after 1,024 characters without either.
_CLAUSE_PATTERN = r"[^.。\n]{1,1024}+[.。\n]?|[.。\n]"
_TEXT_DIGEST_EXPR = "sha2(coalesce(string(text), ''), 256)"


def group_exact_duplicates(
    documents: DataFrame, clauses_per_chunk: int = 8, hash_bits: int = 64
) -> DataFrame:
    """Group rows with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row;
    other columns are ignored. Null text is treated as empty, and null ids sort first. Exactly one
    row per group is kept, even if that row is duplicated. Empty input returns no rows. Neither
    tuning parameter affects the result; see :func:`build_chunk_recipes`.
    """
    recipes_df = materialize(
        build_chunk_recipes(documents, clauses_per_chunk, hash_bits), "recipes"
    )
    groups_df = with_group_totals(
        recipes_df,
        ["recipe"],
        "doc_id",
        keep_id=("max", "doc_id"),
        group_size=("sum", "copies"),
    )
    return groups_df.selectExpr("*", "explode(sequence(1, copies)) AS copy").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AND copy = 1 AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`group_exact_duplicates`, with all their columns."""
    kept_keys_df = (
        group_exact_duplicates(documents)
        .filter("kept")
        .select(F.struct("doc_id", "text_sha256"))
    )
    return select_one_per_key(
        documents,
        F.expr(f"struct(doc_id, {_TEXT_DIGEST_EXPR} AS text_sha256)"),
        kept_keys_df,
    )


def build_chunk_recipes(
    documents: DataFrame, clauses_per_chunk: int = 8, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256``, ``recipe`` and a ``copies`` count per distinct document.

    A chunk id combines the chunk's ``hash_bits``-bit hash with its index among the distinct chunks
    sharing that hash, so two ids are equal if and only if their chunks are equal.
    """
    chunks_df = split_content_chunks(documents, clauses_per_chunk).withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits)
    )
    collisions_df = (
        chunks_df.groupBy("hash")
        .agg(F.expr("collect_set(chunk) AS rivals"))
        .filter("size(rivals) > 1")
        .selectExpr("hash", "posexplode(sort_array(rivals)) AS (variant, chunk)")
    )
    # Materialize the collisions so Spark knows the table is small and avoids shuffling the chunks.
    joined_df = chunks_df.join(
        materialize(collisions_df, "collisions"), ["hash", "chunk"], "left"
    )
    return joined_df.groupBy("doc_id", "text_sha256").agg(
        F.expr("""sort_array(collect_set(
                   struct(place, struct(hash, coalesce(variant, 0) AS variant) AS chunk_id)
               )).chunk_id AS recipe"""),
        F.expr("count_if(place = 0) AS copies"),
    )


def split_content_chunks(documents: DataFrame, clauses_per_chunk: int = 8) -> DataFrame:
    """Return one row per ``chunk``, with its index (``place``), ``doc_id`` and ``text_sha256``.

    A chunk ends where the hash of the last two clauses is a multiple of ``clauses_per_chunk``, so
    an edit affects only nearby chunks. Empty or null text produces one empty chunk.
    """
    clauses_df = documents.select(
        "doc_id",
        F.expr(f"{_TEXT_DIGEST_EXPR} AS text_sha256"),
        F.regexp_extract_all(
            F.expr("coalesce(text, '')"), F.lit(_CLAUSE_PATTERN), 0
        ).alias("clauses"),
    )
    boundaries_expr = f"""concat(
        array(0),
        filter(
            transform(clauses, (clause, number) -> number),
            number -> number > 1
                AND xxhash64(clauses[number - 2], clauses[number - 1]) % {clauses_per_chunk:d} = 0
        ),
        array(size(clauses)))"""
    chunks_expr = """transform(
        sequence(1, size(cuts) - 1),
        cut -> array_join(slice(clauses, cuts[cut - 1] + 1, cuts[cut] - cuts[cut - 1]), ''))"""
    return with_pushdown_barrier(clauses_df, "cuts", boundaries_expr).selectExpr(
        "doc_id", "text_sha256", f"posexplode({chunks_expr}) AS (place, chunk)"
    )
