"""Convert raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``labels`` and ``benchmark``.
All stages but the last preserve the input columns and update ``n_chars`` when they shorten a text.
IDs may be null or duplicated, and empty input produces empty output. Each stage drops documents
only for its documented reason, so null and empty texts pass through until near-duplicate removal.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmill.llm.decontamination import remove_benchmark_passages
from talkmill.llm.line_dedup import remove_repeated_lines
from talkmill.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    build_packing_layout,
    load_toxicity_grades,
)
from talkmill.llm.simhash import drop_near_duplicates
from talkmill.llm.tasks import limit_arrow_batch_size
from talkmill.llm.toxicity import grade_toxicity, train_severity_model
from talkmill.sources.folder import read_table
from talkmill.sources.scratch import materialize

# What is left of a document that is mostly benchmark text is not worth training on.
MAX_BENCHMARK_SHARE = 0.5


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents classified as toxic."""
    limit_arrow_batch_size(spark)
    model = train_severity_model(docs, load_toxicity_grades(spark, sf_dir))
    non_toxic_df = grade_toxicity(_nest_source_columns(docs), model).filter("NOT toxic")
    return _restore_source_columns(non_toxic_df, "text", changed=F.lit(False))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of repeated line sequences and drop documents this leaves blank."""
    deduped_df = remove_repeated_lines(_nest_source_columns(docs))
    changed = F.col("n_removed") > 0
    return _restore_source_columns(
        deduped_df.filter(~changed | F.col("kept_text").rlike(r"\S")),
        "kept_text",
        changed,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    limit_arrow_batch_size(spark)
    decontaminated_df = remove_benchmark_passages(
        _nest_source_columns(docs), read_table(spark, sf_dir, BENCHMARK)
    )
    filtered_df = decontaminated_df.filter(
        F.col("n_hit") <= MAX_BENCHMARK_SHARE * F.col("n_words")
    )
    return _restore_source_columns(filtered_df, "kept_text", changed=F.col("n_hit") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    limit_arrow_batch_size(spark)
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_source_columns(docs: DataFrame) -> DataFrame:
    """Nest the source columns in a struct so that operator output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("rest")
    )


def _restore_source_columns(df: DataFrame, text_col: str, changed: Column) -> DataFrame:
    """Restore the source columns with text from ``text_col``, updating ``n_chars`` if changed."""
    document = F.col("rest").withField("text", F.col(text_col))
    source_schema = df.schema["rest"].dataType
    if "n_chars" in source_schema.names:
        length = F.when(changed, F.length(text_col)).otherwise(F.col("rest.n_chars"))
        document = document.withField(
            "n_chars", length.cast(source_schema["n_chars"].dataType)
        )
    return df.select(document.alias("document")).select("document.*")
